"""Shop ranking and product 360 dashboards over the shop's daily SKU tables.

All period filters compare ``stat_time`` text with the period's first and last
day (``S-N+1 .. S``, inclusive), which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ranking import global_row_number, rank_within
from quayside.operators.reconcile import reconcile
from quayside.operators.tables import publish_tables
from quayside.sources.tables import read_table

DEFAULT_STAT_DAY = "2026-12-31"
DEFAULT_PERIOD_DAYS = 30


def period_bounds(stat_day: str, days: int) -> tuple[str, str]:
    end = _dt.date.fromisoformat(stat_day)
    return (end - _dt.timedelta(days=days - 1)).isoformat(), end.isoformat()


def in_period(col: str, stat_day: str, days: int):
    lo, hi = period_bounds(stat_day, days)
    return F.col(col).between(lo, hi)


# -- ranking dashboard ---------------------------------------------------------

def sales_clean(sales: DataFrame) -> DataFrame:
    """Daily SKU sales rows with non-negative amount and volume."""
    return sales.where((F.col("sales_amount") >= 0) & (F.col("sales_volume") >= 0)).select(
        "shop_id", "product_id", "sku_id", "stat_time",
        F.col("sales_amount").alias("cleaned_sales_amount"),
        F.col("sales_volume").alias("cleaned_sales_volume"),
        "pay_buyer_num", "product_visitor_num")


def product_categories(skus: DataFrame) -> DataFrame:
    """One category per product (the distinct product-category pairs of the SKU table)."""
    return skus.select("product_id", "category_id", "category_name").distinct()


def product_sales_daily(sales: DataFrame, skus: DataFrame) -> DataFrame:
    clean = sales_clean(sales)
    # Aggregate to product-day first, then attach the (small, per-product) category.
    daily = clean.groupBy("shop_id", "product_id", "stat_time").agg(
        F.sum("cleaned_sales_amount").alias("daily_sales_amount"),
        F.sum("cleaned_sales_volume").cast("bigint").alias("daily_sales_volume"),
        F.sum("pay_buyer_num").cast("bigint").alias("daily_pay_buyer"),
        F.sum("product_visitor_num").cast("bigint").alias("daily_visitor"))
    j = daily.join(product_categories(skus), "product_id", "left")
    return j.select("shop_id", "product_id", "category_id", "category_name", "stat_time",
                    "daily_sales_amount", "daily_sales_volume", "daily_pay_buyer", "daily_visitor")


def product_ranking(sales: DataFrame, skus: DataFrame, stat_day: str = DEFAULT_STAT_DAY,
                    days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    daily = product_sales_daily(sales.where(in_period("stat_time", stat_day, days)), skus)
    tot = daily.groupBy("shop_id", "product_id", "category_id", "category_name").agg(
        F.sum("daily_sales_amount").alias("total_sales_amount"),
        F.sum("daily_sales_volume").alias("total_sales_volume"),
        F.sum("daily_pay_buyer").alias("total_pay_buyer"),
        F.sum("daily_visitor").alias("total_visitor"))
    tot = tot.withColumn("pay_conversion_rate", F.when(
        F.col("total_visitor") != 0, F.round(F.col("total_pay_buyer") / F.col("total_visitor"), 4)))
    order = [F.col("total_sales_amount").desc(), F.col("shop_id").asc(), F.col("product_id").asc()]
    ranked = global_row_number(tot, order, "sales_rank")
    ranked = rank_within(ranked, "category_id", order, "category_sales_rank")
    return ranked.select("shop_id", "product_id", "category_id", "category_name", "total_sales_amount",
                         "total_sales_volume", "total_pay_buyer", "total_visitor", "pay_conversion_rate",
                         F.col("sales_rank").cast("int").alias("sales_rank"),
                         F.col("category_sales_rank").cast("int").alias("category_sales_rank"))


def price_strength_overview(price: DataFrame, stat_day: str = DEFAULT_STAT_DAY,
                            days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    return (price.where(F.col("stat_time") == stat_day)
            .groupBy("price_strength_star")
            .agg(F.countDistinct("product_id").alias("product_count"))
            .withColumn("time_type", F.lit(f"{days}天")))


def price_strength_warning(price: DataFrame, stat_day: str = DEFAULT_STAT_DAY,
                           days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    flagged = (F.col("price_strength_warning") == "Y") | (F.col("product_strength_warning") == "Y")
    return price.where((F.col("stat_time") == stat_day) & flagged).select(
        "shop_id", "product_id", F.col("price_strength_warning").alias("price_warn"),
        F.col("product_strength_warning").alias("product_warn"), "price_strength_star", "coupon_after_price")


def first_decimal_number(col: str):
    """The first ``digits.digits`` number in the text, as a double (null if none)."""
    return F.regexp_extract(F.col(col), r"(\d+\.\d+)", 1).try_cast("double")


def traffic_source_top10(traffic: DataFrame, stat_day: str = DEFAULT_STAT_DAY,
                         days: int = DEFAULT_PERIOD_DAYS, k: int = 10) -> DataFrame:
    agg = (traffic.where(in_period("stat_time", stat_day, days))
           .groupBy("traffic_source")
           .agg(F.sum("visitor_num_from_source").cast("bigint").alias("total_visitor"),
                F.avg(first_decimal_number("pay_conversion_rate_from_source")).alias("avg_conversion_rate")))
    return agg.orderBy(F.col("total_visitor").desc(), F.col("traffic_source").asc()).limit(k)


def search_word_top10(search: DataFrame, stat_day: str = DEFAULT_STAT_DAY,
                      days: int = DEFAULT_PERIOD_DAYS, k: int = 10) -> DataFrame:
    agg = (search.where(in_period("stat_time", stat_day, days))
           .groupBy("search_word")
           .agg(F.sum("search_visitor_num").cast("bigint").alias("total_search_visitor")))
    return agg.orderBy(F.col("total_search_visitor").desc(), F.col("search_word").asc()).limit(k)


def shop_ranking_job(spark: SparkSession, base: str, out_dir: str, stat_day: str = DEFAULT_STAT_DAY,
                     days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    t = _inputs(spark, base)
    tables = {
        "sales_clean": sales_clean(t["sales"]),
        "product_sales_daily": product_sales_daily(t["sales"], t["skus"]),
        "product_ranking": product_ranking(t["sales"], t["skus"], stat_day, days),
        "price_strength_overview": price_strength_overview(t["price"], stat_day, days),
        "price_strength_warning": price_strength_warning(t["price"], stat_day, days),
        "traffic_source_top10": traffic_source_top10(t["traffic"], stat_day, days),
        "search_word_top10": search_word_top10(t["search"], stat_day, days),
    }
    return publish_tables(spark, tables, out_dir)


# -- product 360 ---------------------------------------------------------------

def product_360(sales: DataFrame, skus: DataFrame, traffic: DataFrame, search: DataFrame,
                price: DataFrame, stat_day: str = DEFAULT_STAT_DAY, days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    """Per product of the SKU table: period sales, visitors per traffic source,
    SKU colours, latest price star and keyword traffic. Each source is
    aggregated to one row per product before the joins, so nothing multiplies."""
    keys = ["shop_id", "product_id"]
    products = skus.groupBy(*keys).agg(
        F.min("product_name").alias("product_name"), F.min("category_name").alias("category_name"),
        F.array_sort(F.collect_set("color_type")).alias("sku_colors"))
    sold = (sales_clean(sales).where(in_period("stat_time", stat_day, days)).groupBy(*keys)
            .agg(F.sum("cleaned_sales_amount").alias("sales_amount"),
                 F.sum("cleaned_sales_volume").cast("bigint").alias("sales_volume"),
                 F.sum("pay_buyer_num").cast("bigint").alias("pay_buyers")))
    sources = (traffic.where(in_period("stat_time", stat_day, days))
               .groupBy(*keys, "traffic_source").agg(F.sum("visitor_num_from_source").cast("bigint").alias("v"))
               .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("traffic_source", "v")))
                                   .alias("source_visitors")))
    stars = (price.where((F.col("stat_time") <= stat_day) & F.col("price_strength_star").isNotNull())
             .groupBy(*keys).agg(F.max_by("price_strength_star", "stat_time").alias("price_star")))
    words = (search.where(in_period("stat_time", stat_day, days)).groupBy(*keys)
             .agg(F.sum("search_visitor_num").cast("bigint").alias("keyword_visitors")))
    j = (products.join(sold, keys, "left").join(sources, keys, "left")
         .join(stars, keys, "left").join(words, keys, "left"))
    empty_map = F.create_map().cast("map<string,bigint>")
    return j.select(
        *keys, "product_name", "category_name",
        F.coalesce("sales_amount", F.lit(0.0)).alias("sales_amount"),
        F.coalesce("sales_volume", F.lit(0).cast("bigint")).alias("sales_volume"),
        F.coalesce("pay_buyers", F.lit(0).cast("bigint")).alias("pay_buyers"),
        F.coalesce("source_visitors", empty_map).alias("source_visitors"),
        "sku_colors", "price_star",
        F.coalesce("keyword_visitors", F.lit(0).cast("bigint")).alias("keyword_visitors"))


def product_metrics(sales: DataFrame, stat_day: str = DEFAULT_STAT_DAY, days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    keys = ["shop_id", "product_id"]
    clean = sales_clean(sales).where(in_period("stat_time", stat_day, days))
    per_sku = clean.groupBy(*keys, "sku_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_sku.groupBy(*keys).agg(
        F.min_by("sku_id", F.struct((-F.col("n")).alias("m"), F.col("sku_id"))).alias("top_sku"))
    tot = clean.groupBy(*keys).agg(
        F.sum("cleaned_sales_amount").alias("amount"), F.sum("cleaned_sales_volume").alias("volume"),
        F.countDistinct("stat_time").alias("order_days"))
    j = tot.join(top, keys)
    return j.select(*keys, "top_sku",
                    F.when(F.col("volume") != 0, F.col("amount") / F.col("volume")).alias("mean_price"),
                    "order_days")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """UTF-8 CSV with a header; maps and arrays are written as JSON text.

    Returns the rows read back with the original types, for a round-trip check.
    """
    complex_cols = {f.name: f.dataType for f in df.schema.fields
                    if f.dataType.typeName() in ("map", "array", "struct")}
    flat = df.select(*[F.to_json(c).alias(c) if c in complex_cols else F.col(c) for c in df.columns])
    flat.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    back = df.sparkSession.read.option("header", True).option("encoding", "UTF-8").schema(flat.schema).csv(path)
    return back.select(*[F.from_json(c, complex_cols[c]).alias(c) if c in complex_cols else F.col(c)
                         for c in df.columns])


def product_360_job(spark: SparkSession, base: str, out_dir: str, stat_day: str = DEFAULT_STAT_DAY,
                    days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    t = _inputs(spark, base)
    view = product_360(t["sales"], t["skus"], t["traffic"], t["search"], t["price"], stat_day, days)
    metrics = product_metrics(t["sales"], stat_day, days)
    layered = view.where(F.col("sales_volume") > 0).select(
        "shop_id", "product_id", (F.col("sales_amount") / F.col("sales_volume")).alias("mean_price"))
    direct = metrics.where(F.col("mean_price").isNotNull()).select("shop_id", "product_id", "mean_price")
    checks = reconcile(layered, direct, ["shop_id", "product_id"], ["mean_price"])
    counts = publish_tables(spark, {"product_360": view, "product_metrics": metrics,
                                    "reconcile_results": checks}, out_dir)
    back = export_csv(spark.read.parquet(f"{out_dir}/product_360"), f"{out_dir}/product_360_csv")
    written = spark.read.parquet(f"{out_dir}/product_360")

    def comparable(df):
        # set operations cannot take maps; compare their sorted entries instead
        return df.select(*[F.array_sort(F.map_entries(c)).alias(c) if t.startswith("map") else F.col(c)
                           for c, t in df.dtypes])

    if back.count() != written.count() or comparable(back).exceptAll(comparable(written)).count() != 0:
        raise RuntimeError("CSV export of product_360 does not read back to the same rows")
    return counts


# -- entry points taking (spark, base) ----------------------------------------

def _inputs(spark, base):
    return {
        "sales": read_table(spark, base, "shop_sku_daily"),
        "skus": read_table(spark, base, "shop_skus"),
        "price": read_table(spark, base, "price_strength_daily"),
        "traffic": read_table(spark, base, "shop_traffic_daily"),
        "search": read_table(spark, base, "shop_search_daily"),
    }


def sales_clean_from(spark, base):
    return sales_clean(read_table(spark, base, "shop_sku_daily"))


def product_sales_daily_from(spark, base):
    t = _inputs(spark, base)
    return product_sales_daily(t["sales"], t["skus"])


def product_ranking_from(spark, base, stat_day=DEFAULT_STAT_DAY, days=DEFAULT_PERIOD_DAYS):
    t = _inputs(spark, base)
    return product_ranking(t["sales"], t["skus"], stat_day, days)


def price_strength_overview_from(spark, base, stat_day=DEFAULT_STAT_DAY, days=DEFAULT_PERIOD_DAYS):
    return price_strength_overview(read_table(spark, base, "price_strength_daily"), stat_day, days)


def price_strength_warning_from(spark, base, stat_day=DEFAULT_STAT_DAY, days=DEFAULT_PERIOD_DAYS):
    return price_strength_warning(read_table(spark, base, "price_strength_daily"), stat_day, days)


def traffic_source_top10_from(spark, base, stat_day=DEFAULT_STAT_DAY, days=DEFAULT_PERIOD_DAYS):
    return traffic_source_top10(read_table(spark, base, "shop_traffic_daily"), stat_day, days)


def search_word_top10_from(spark, base, stat_day=DEFAULT_STAT_DAY, days=DEFAULT_PERIOD_DAYS):
    return search_word_top10(read_table(spark, base, "shop_search_daily"), stat_day, days)


def shop_ranking_job_from(spark, base, out_dir=None):
    from quayside.session import scratch_dir
    return shop_ranking_job(spark, base, out_dir or scratch_dir(spark, "shop_ranking"))


def product_360_from(spark, base, stat_day=DEFAULT_STAT_DAY, days=DEFAULT_PERIOD_DAYS):
    t = _inputs(spark, base)
    return product_360(t["sales"], t["skus"], t["traffic"], t["search"], t["price"], stat_day, days)


def product_metrics_from(spark, base, stat_day=DEFAULT_STAT_DAY, days=DEFAULT_PERIOD_DAYS):
    return product_metrics(read_table(spark, base, "shop_sku_daily"), stat_day, days)


def product_360_job_from(spark, base, out_dir=None):
    from quayside.session import scratch_dir
    return product_360_job(spark, base, out_dir or scratch_dir(spark, "product_360"))


# -- reference SQL (DuckDB), period 2026-12-02 .. 2026-12-31 --------------------

SALES_CLEAN_SQL = """
select shop_id, product_id, sku_id, stat_time, sales_amount cleaned_sales_amount, sales_volume cleaned_sales_volume,
  pay_buyer_num, product_visitor_num from shop_sku_daily where sales_amount >= 0 and sales_volume >= 0
"""

PRODUCT_SALES_DAILY_SQL = """
with c as (select distinct product_id, category_id, category_name from shop_skus)
select s.shop_id, s.product_id, c.category_id, c.category_name, s.stat_time,
  sum(sales_amount) daily_sales_amount, sum(sales_volume)::bigint daily_sales_volume,
  sum(pay_buyer_num)::bigint daily_pay_buyer, sum(product_visitor_num)::bigint daily_visitor
from shop_sku_daily s left join c using (product_id)
where sales_amount >= 0 and sales_volume >= 0
group by all
"""

PRODUCT_RANKING_SQL = """
with c as (select distinct product_id, category_id, category_name from shop_skus),
t as (select s.shop_id, s.product_id, c.category_id, c.category_name,
  sum(sales_amount) total_sales_amount, sum(sales_volume)::bigint total_sales_volume,
  sum(pay_buyer_num)::bigint total_pay_buyer, sum(product_visitor_num)::bigint total_visitor
  from shop_sku_daily s left join c using (product_id)
  where sales_amount >= 0 and sales_volume >= 0 and stat_time between '2026-12-02' and '2026-12-31'
  group by all)
select *, case when total_visitor <> 0 then round(total_pay_buyer / total_visitor, 4) end pay_conversion_rate,
  row_number() over (order by total_sales_amount desc, shop_id, product_id)::int sales_rank,
  row_number() over (partition by category_id order by total_sales_amount desc, shop_id, product_id)::int category_sales_rank
from t
"""

PRICE_STRENGTH_OVERVIEW_SQL = """
select price_strength_star, count(distinct product_id) product_count, '30天' time_type
from price_strength_daily where stat_time = '2026-12-31' group by price_strength_star
"""

PRICE_STRENGTH_WARNING_SQL = """
select shop_id, product_id, price_strength_warning price_warn, product_strength_warning product_warn,
  price_strength_star, coupon_after_price
from price_strength_daily
where stat_time = '2026-12-31' and (price_strength_warning = 'Y' or product_strength_warning = 'Y')
"""

TRAFFIC_SOURCE_TOP10_SQL = """
select traffic_source, sum(visitor_num_from_source)::bigint total_visitor,
  avg(try_cast(nullif(regexp_extract(pay_conversion_rate_from_source, '(\\d+\\.\\d+)', 1), '') as double)) avg_conversion_rate
from shop_traffic_daily where stat_time between '2026-12-02' and '2026-12-31'
group by traffic_source order by total_visitor desc, traffic_source limit 10
"""

SEARCH_WORD_TOP10_SQL = """
select search_word, sum(search_visitor_num)::bigint total_search_visitor
from shop_search_daily where stat_time between '2026-12-02' and '2026-12-31'
group by search_word order by total_search_visitor desc, search_word limit 10
"""

PRODUCT_METRICS_SQL = """
with c as (select * from shop_sku_daily
           where sales_amount >= 0 and sales_volume >= 0 and stat_time between '2026-12-02' and '2026-12-31'),
k as (select shop_id, product_id, sku_id, count(*) n from c group by all),
top as (select shop_id, product_id, arg_min(sku_id, (-n, sku_id)) top_sku from k group by all)
select shop_id, product_id, top_sku,
  case when sum(sales_volume) <> 0 then sum(sales_amount) / sum(sales_volume) end mean_price,
  count(distinct stat_time) order_days
from c join top using (shop_id, product_id) group by shop_id, product_id, top_sku
"""
