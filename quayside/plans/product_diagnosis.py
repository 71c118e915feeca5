"""Product diagnosis dashboard.

Grades product rows by score, derives value ratios, compares each row with its
category's means and tags core and potential products. Each product row stands
alone (a product may have a row per day). The three "direct views" are the
single-query versions the dashboard shows without the layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ranking import exact_percentiles
from quayside.operators.tables import publish_tables
from quayside.sources.tables import read_table

# Weights of the competitiveness score: traffic, conversion, service, new users, content.
DEFAULT_WEIGHTS = {"traffic": 0.35, "conversion": 0.30, "service": 0.15, "new_user": 0.10, "content": 0.10}

# Grade labels by score threshold (85, 70, 50, below).
GRADE_LABELS = ("A级", "B级", "C级", "D级")
VALUE_TAGS = ("核心商品", "潜力商品", "一般商品")


def _grade(score, labels) -> F.Column:
    s = F.col(score)
    return (F.when(s >= 85, labels[0]).when(s >= 70, labels[1])
            .when(s >= 50, labels[2]).otherwise(labels[3]))


def product_grade(products: DataFrame) -> DataFrame:
    """Rows with a product id, each with its score level."""
    return products.where(F.col("product_id").isNotNull()).withColumn(
        "score_level", _grade("score", GRADE_LABELS))


def product_value_ratios(products: DataFrame) -> DataFrame:
    g = product_grade(products)
    vol = F.col("sales_volume")
    return g.select(
        "product_id", "product_name", "category", "data_date", "score_level",
        (F.col("price") * vol).alias("total_amount"),
        F.when(vol != 0, F.col("price") / vol).alias("price_sales_ratio"),
        F.when(vol != 0, F.col("visit_count") / vol).alias("visit_sales_ratio"),
    )


def category_benchmark(products: DataFrame) -> DataFrame:
    g = product_grade(products)
    return g.groupBy("category").agg(
        F.avg("visit_count").alias("avg_visit"),
        F.avg("conversion_rate").alias("avg_conversion"),
        F.avg("content_engagement").alias("avg_content"),
        F.avg("new_user_count").alias("avg_new_user"),
        F.avg("service_rating").alias("avg_service"),
    )


def product_value_tag(products: DataFrame) -> DataFrame:
    """Core products: grade A at or above the 80th amount percentile; potential:
    grade B with fewer visits per sale than average."""
    ratios = product_value_ratios(products)
    cents = ratios.select((F.col("total_amount") * 100).cast("bigint").alias("cents"))
    p80 = exact_percentiles(cents, "cents", [0.8])[0]
    stats = ratios.agg(F.avg("visit_sales_ratio").alias("avg_ratio")) \
        .select("avg_ratio", (F.lit(p80).cast("double") / 100).alias("p80"), F.lit(1).alias("_one"))
    joined = ratios.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
    tag = (F.when((F.col("score_level") == GRADE_LABELS[0]) & (F.col("total_amount") >= F.col("p80")), VALUE_TAGS[0])
           .when((F.col("score_level") == GRADE_LABELS[1]) & (F.col("visit_sales_ratio") < F.col("avg_ratio")),
                 VALUE_TAGS[1])
           .otherwise(VALUE_TAGS[2]))
    return joined.select(*ratios.columns, tag.alias("value_tag"))


def competitiveness_score(products: DataFrame, weights: dict | None = None) -> DataFrame:
    w = dict(DEFAULT_WEIGHTS, **(weights or {}))
    g = product_grade(products)
    bench = category_benchmark(products)
    j = g.join(bench, "category", "left")

    def idx(v, m):
        return F.when(F.col(m) != 0, F.col(v) / F.col(m))

    out = j.select(
        "product_id", "product_name", "category", "data_date",
        idx("visit_count", "avg_visit").alias("traffic_index"),
        idx("conversion_rate", "avg_conversion").alias("conversion_index"),
        idx("service_rating", "avg_service").alias("service_index"),
        idx("content_engagement", "avg_content").alias("content_index"),
        idx("new_user_count", "avg_new_user").alias("new_user_index"),
    )
    total = (F.col("traffic_index") * w["traffic"] + F.col("conversion_index") * w["conversion"]
             + F.col("service_index") * w["service"] + F.col("new_user_index") * w["new_user"]
             + F.col("content_index") * w["content"])
    return out.withColumn("total_score", total)


# -- direct views -------------------------------------------------------------

def score_amount_view(products: DataFrame) -> DataFrame:
    return (products.select(
        "product_id", "product_name", _grade("score", ("A", "B", "C", "D")).alias("score_level"),
        (F.col("price") * F.col("sales_volume")).alias("total_amount"),
        F.lit("score-amount").alias("analysis_dimension"))
        .orderBy(F.col("total_amount").desc()))


def price_band_view(products: DataFrame) -> DataFrame:
    p = F.col("price")
    band = (F.when(p < 100, "0-100元").when(p < 500, "100-500元")
            .when(p < 1000, "500-1000元").otherwise("1000元以上"))
    return (products.select("product_id", "product_name", band.alias("price_range"), "sales_volume",
                            F.lit("price-sales").alias("analysis_dimension"))
            .orderBy(F.col("price_range").asc(), F.col("sales_volume").desc()))


def visit_conversion_view(products: DataFrame) -> DataFrame:
    rate = F.when(F.col("visit_count") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("sales_volume") / F.col("visit_count"), 4))
    return (products.select("product_id", "product_name", "visit_count", "sales_volume",
                            rate.alias("visit_sales_rate"), F.lit("visit-sales").alias("analysis_dimension"))
            .orderBy(F.col("visit_sales_rate").desc(), F.col("visit_count").desc()))


LAYERS = {
    "product_grade": product_grade,
    "product_value_ratios": product_value_ratios,
    "category_benchmark": category_benchmark,
    "product_value_tag": product_value_tag,
    "competitiveness_score": competitiveness_score,
}


def product_diagnosis_job(spark: SparkSession, products: DataFrame, out_dir: str) -> DataFrame:
    """Write every layer as a Parquet table (replaced on rerun) and report row counts."""
    return publish_tables(spark, {name: fn(products) for name, fn in LAYERS.items()}, out_dir)


# -- entry points taking (spark, base) ----------------------------------------

def _products(spark, base):
    return read_table(spark, base, "product_scores")


def product_grade_from(spark: SparkSession, base: str) -> DataFrame:
    return product_grade(_products(spark, base))


def product_value_ratios_from(spark: SparkSession, base: str) -> DataFrame:
    return product_value_ratios(_products(spark, base))


def category_benchmark_from(spark: SparkSession, base: str) -> DataFrame:
    return category_benchmark(_products(spark, base))


def product_value_tag_from(spark: SparkSession, base: str) -> DataFrame:
    return product_value_tag(_products(spark, base))


def competitiveness_score_from(spark: SparkSession, base: str) -> DataFrame:
    return competitiveness_score(_products(spark, base))


def score_amount_view_from(spark: SparkSession, base: str) -> DataFrame:
    return score_amount_view(_products(spark, base))


def price_band_view_from(spark: SparkSession, base: str) -> DataFrame:
    return price_band_view(_products(spark, base))


def visit_conversion_view_from(spark: SparkSession, base: str) -> DataFrame:
    return visit_conversion_view(_products(spark, base))


def product_diagnosis_job_from(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    from quayside.session import scratch_dir
    return product_diagnosis_job(spark, _products(spark, base), out_dir or scratch_dir(spark, "product_diagnosis"))


# -- reference SQL (DuckDB) for the layers that SQL states exactly --------------

PRODUCT_GRADE_SQL = """
select *, case when score >= 85 then 'A级' when score >= 70 then 'B级' when score >= 50 then 'C级' else 'D级' end as score_level
from product_scores where product_id is not null
"""

PRODUCT_VALUE_RATIOS_SQL = """
select product_id, product_name, category, data_date,
  case when score >= 85 then 'A级' when score >= 70 then 'B级' when score >= 50 then 'C级' else 'D级' end as score_level,
  price * sales_volume as total_amount,
  case when sales_volume <> 0 then price / sales_volume end as price_sales_ratio,
  case when sales_volume <> 0 then visit_count / sales_volume end as visit_sales_ratio
from product_scores where product_id is not null
"""

CATEGORY_BENCHMARK_SQL = """
select category, avg(visit_count) avg_visit, avg(conversion_rate) avg_conversion, avg(content_engagement) avg_content,
  avg(new_user_count) avg_new_user, avg(service_rating) avg_service
from product_scores where product_id is not null group by category
"""

COMPETITIVENESS_SCORE_SQL = """
with g as (select * from product_scores where product_id is not null),
b as (select category, avg(visit_count) av, avg(conversion_rate) ac, avg(content_engagement) ace,
             avg(new_user_count) an, avg(service_rating) asv from g group by category),
i as (select g.product_id, g.product_name, g.category, g.data_date,
        case when av <> 0 then visit_count / av end traffic_index,
        case when ac <> 0 then conversion_rate / ac end conversion_index,
        case when asv <> 0 then service_rating / asv end service_index,
        case when ace <> 0 then content_engagement / ace end content_index,
        case when an <> 0 then new_user_count / an end new_user_index
      from g left join b using (category))
select *, traffic_index * 0.35 + conversion_index * 0.30 + service_index * 0.15 + new_user_index * 0.10
          + content_index * 0.10 as total_score from i
"""

PRODUCT_VALUE_TAG_SQL = """
with r as (
  select product_id, product_name, category, data_date,
    case when score >= 85 then 'A级' when score >= 70 then 'B级' when score >= 50 then 'C级' else 'D级' end as score_level,
    price * sales_volume as total_amount,
    case when sales_volume <> 0 then price / sales_volume end as price_sales_ratio,
    case when sales_volume <> 0 then visit_count / sales_volume end as visit_sales_ratio
  from product_scores where product_id is not null),
s as (select quantile_cont(trunc(total_amount * 100)::bigint, 0.8) / 100 p80, avg(visit_sales_ratio) avg_ratio from r)
select r.*, case when score_level = 'A级' and total_amount >= p80 then '核心商品'
                 when score_level = 'B级' and visit_sales_ratio < avg_ratio then '潜力商品' else '一般商品' end value_tag
from r, s
"""

SCORE_AMOUNT_VIEW_SQL = """
select product_id, product_name,
  case when score >= 85 then 'A' when score >= 70 then 'B' when score >= 50 then 'C' else 'D' end score_level,
  price * sales_volume total_amount, 'score-amount' analysis_dimension
from product_scores
"""

PRICE_BAND_VIEW_SQL = """
select product_id, product_name,
  case when price < 100 then '0-100元' when price < 500 then '100-500元' when price < 1000 then '500-1000元' else '1000元以上' end price_range,
  sales_volume, 'price-sales' analysis_dimension
from product_scores
"""

VISIT_CONVERSION_VIEW_SQL = """
select product_id, product_name, visit_count, sales_volume,
  case when visit_count = 0 then 0.0 else round(sales_volume / visit_count, 4) end visit_sales_rate,
  'visit-sales' analysis_dimension
from product_scores
"""
