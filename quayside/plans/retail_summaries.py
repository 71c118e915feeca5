"""Summary layer of the retail warehouse: one-day, n-day and to-date tables.

Facts are aggregated per key before any dimension join, so a hot SKU or user
only ever reaches the join as one row. The n-day tables read one pass of facts
over the whole 30-day range and sum each measure conditionally for 7 and 30
days, instead of rereading per period.

Each table has two functions: one works on the rows of the layer below, wherever
they come from, for all days among them at once; the other computes those rows
from the change feed or the behaviour log first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import as_long, lit_date, parse_day, shift_day
from quayside.plans import retail_facts as facts
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.retail_dims import dim_coupon, dim_province, dim_sku
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import Feed

SKU_ATTRS = ["sku_name", "category1_id", "category1_name", "category2_id", "category2_name",
             "category3_id", "category3_name", "tm_id", "tm_name"]
AMOUNTS = ["split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount"]
ORDER_MEASURES = ["order_count", "order_num", "order_original_amount", "activity_reduce_amount",
                  "coupon_reduce_amount", "order_total_amount"]


def sku_attributes_on(feed: Feed, keys: DataFrame, last_day) -> DataFrame:
    """SKU name, categories and brand as of each row's ``ds``.

    ``keys`` holds ``sku_id`` (bigint) and ``ds``. Each level is joined through
    its day versions, so a renamed brand shows its name of that day.
    """
    def ver(table, cols):
        v = feed.day_versions("shop", table, last_day)
        return v.select(*[F.col(a).alias(b) for a, b in cols.items()],
                        F.col("start_day").alias(f"_s_{table}"), F.col("end_day").alias(f"_e_{table}"))

    def on_day(df, right, lk, rk, table):
        cond = ((df[lk] == right[rk]) & (df["ds"] >= right[f"_s_{table}"]) & (df["ds"] <= right[f"_e_{table}"]))
        return df.join(right, cond, "left").drop(f"_s_{table}", f"_e_{table}")

    k = keys.select("sku_id", "ds").distinct().withColumn("_sku", F.col("sku_id").cast("string"))
    j = on_day(k, ver("sku_info", {"id": "_sid", "sku_name": "sku_name", "category3_id": "_c3", "tm_id": "_tm"}),
               "_sku", "_sid", "sku_info")
    j = on_day(j, ver("base_category3", {"id": "_c3id", "name": "category3_name", "category2_id": "_c2"}),
               "_c3", "_c3id", "base_category3")
    j = on_day(j, ver("base_category2", {"id": "_c2id", "name": "category2_name", "category1_id": "_c1"}),
               "_c2", "_c2id", "base_category2")
    j = on_day(j, ver("base_category1", {"id": "_c1id", "name": "category1_name"}), "_c1", "_c1id", "base_category1")
    j = on_day(j, ver("base_trademark", {"id": "_tmid", "tm_name": "tm_name"}), "_tm", "_tmid", "base_trademark")
    return j.select("sku_id", "ds", "sku_name", as_long("_c1").alias("category1_id"), "category1_name",
                    as_long("_c2").alias("category2_id"), "category2_name", as_long("_c3").alias("category3_id"),
                    "category3_name", as_long("_tm").alias("tm_id"), "tm_name")


def _order_aggs(suffix: str):
    return [F.count(F.lit(1)).alias(f"order_count_{suffix}"),
            F.sum("sku_num").alias(f"order_num_{suffix}"),
            F.sum("split_original_amount").cast("decimal(16,2)").alias(f"order_original_amount_{suffix}"),
            F.sum("split_activity_amount").cast("decimal(16,2)").alias(f"activity_reduce_amount_{suffix}"),
            F.sum("split_coupon_amount").cast("decimal(16,2)").alias(f"coupon_reduce_amount_{suffix}"),
            F.sum("split_total_amount").cast("decimal(16,2)").alias(f"order_total_amount_{suffix}")]


def sku_orders_by_user(lines: DataFrame, sku: DataFrame) -> DataFrame:
    agg = orders_by_user_and_sku(lines)
    j = agg.join(sku.select(F.col("id").alias("sku_id"), *SKU_ATTRS, "ds"), ["sku_id", "ds"], "left")
    return j.select("user_id", "sku_id", *SKU_ATTRS, *[f"{m}_1d" for m in ORDER_MEASURES], "ds")


def user_sku_order_1d(feed: Feed, day) -> DataFrame:
    return sku_orders_by_user(facts.fact_order_detail(feed, day), dim_sku(feed, day))


def user_sku_order_days(feed: Feed, first_day, last_day) -> DataFrame:
    """``user_sku_order_1d`` of every day in the range (without attributes)."""
    return orders_by_user_and_sku(facts.order_lines(feed, first_day, last_day))


def orders_by_user_and_sku(lines: DataFrame) -> DataFrame:
    return lines.groupBy("user_id", "sku_id", "ds").agg(*_order_aggs("1d"))


def with_sku_attributes(feed: Feed, per_pair: DataFrame, day) -> DataFrame:
    """Adds the SKU's attributes on ``day``, or on the row's own ``ds`` if the SKU is gone by then.

    ``ds`` becomes the day that the attributes are of.
    """
    last = feed.day_versions("shop", "sku_info", day).groupBy(as_long("id").alias("sku_id")).agg(
        F.max("end_day").alias("_last"))
    as_of = F.when(F.col("_last") >= lit_date(day), lit_date(day)).otherwise(F.col("ds"))
    dated = per_pair.join(last, "sku_id", "left").withColumn("ds", as_of).drop("_last")
    attrs = sku_attributes_on(feed, dated.where(F.col("sku_id").isNotNull()), day)
    return dated.join(attrs, ["sku_id", "ds"], "left")


def user_sku_order_nd(feed: Feed, day) -> DataFrame:
    return user_sku_orders(feed, day).withColumn("ds", lit_date(day))


def user_sku_orders(feed: Feed, day) -> DataFrame:
    """``user_sku_order_nd`` with ``ds`` as the day that the SKU's attributes are of."""
    daily = user_sku_order_days(feed, shift_day(parse_day(day), -29), day)
    return sku_order_periods(daily, day, lambda pairs: with_sku_attributes(feed, pairs, parse_day(day)))


def attributes_of(daily: DataFrame, sku: DataFrame, day) -> Callable[[DataFrame], DataFrame]:
    """What ``with_sku_attributes`` adds, from day rows that have attributes and the SKU table of ``day``."""
    then = daily.select("sku_id", "ds", F.struct(*SKU_ATTRS).alias("then")).dropDuplicates(["sku_id", "ds"])
    now = sku.select(F.col("id").alias("sku_id"), F.struct(*SKU_ATTRS).alias("now"))

    def add(per_pair: DataFrame) -> DataFrame:
        both = per_pair.join(now, "sku_id", "left").join(then, ["sku_id", "ds"], "left")
        return (both.withColumns({"ds": F.when(F.col("now").isNotNull(), lit_date(day)).otherwise(F.col("ds")),
                                  "now": F.coalesce("now", "then")})
                .select(*per_pair.columns, "now.*"))
    return add


def sku_order_periods(daily: DataFrame, day, with_attributes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Measures of 7 and 30 days from the day rows of the last 30."""
    d = parse_day(day)
    in7 = F.col("ds") >= lit_date(shift_day(d, -6))
    aggs = []

    def kind(m):
        return "bigint" if m in ("order_count", "order_num") else "decimal(16,2)"

    for m in ORDER_MEASURES:
        week = F.sum(F.when(in7, F.col(f"{m}_1d")))
        aggs.append(F.coalesce(week, F.lit(0)).cast(kind(m)).alias(f"{m}_7d"))
    for m in ORDER_MEASURES:
        aggs.append(F.sum(f"{m}_1d").cast(kind(m)).alias(f"{m}_30d"))
    aggs.append(F.max("ds").alias("ds"))
    per_pair = daily.groupBy("user_id", "sku_id").agg(*aggs)
    return with_attributes(per_pair).select("user_id", "sku_id", *SKU_ATTRS, *[f"{m}_7d" for m in ORDER_MEASURES],
                    *[f"{m}_30d" for m in ORDER_MEASURES], "ds")


def user_order_1d(feed: Feed, day) -> DataFrame:
    return orders_by_user(facts.fact_order_detail(feed, day))


def orders_by_user(lines: DataFrame) -> DataFrame:
    return lines.groupBy("user_id", "ds").agg(
        F.countDistinct("order_id").alias("order_count_1d"), F.sum("sku_num").alias("order_num_1d"),
        F.sum("split_original_amount").cast("decimal(16,2)").alias("order_original_amount_1d"),
        F.sum("split_activity_amount").cast("decimal(16,2)").alias("activity_reduce_amount_1d"),
        F.sum("split_coupon_amount").cast("decimal(16,2)").alias("coupon_reduce_amount_1d"),
        F.sum("split_total_amount").cast("decimal(16,2)").alias("order_total_amount_1d")) \
        .select("user_id", *[f"{m}_1d" for m in ORDER_MEASURES], "ds")


def user_order_days(feed: Feed, first_day, last_day) -> DataFrame:
    """Per user and day in the range: whether and how much the user ordered."""
    lines = facts.order_lines(feed, first_day, last_day)
    return lines.groupBy("user_id", "ds").agg(F.countDistinct("order_id").alias("order_count_1d"))


def user_cart_add_1d(feed: Feed, day) -> DataFrame:
    return cart_adds_by_user(facts.fact_cart_add(feed, day))


def cart_adds_by_user(adds: DataFrame) -> DataFrame:
    return (adds.groupBy("user_id", "ds").agg(F.count(F.lit(1)).alias("cart_add_count_1d"),
                                              F.sum("sku_num").alias("cart_add_num_1d"))
            .select("user_id", "cart_add_count_1d", "cart_add_num_1d", "ds"))


def user_payment_1d(feed: Feed, day) -> DataFrame:
    return payments_by_user(facts.fact_pay_success(feed, day))


def payments_by_user(payments: DataFrame) -> DataFrame:
    return (payments.groupBy("user_id", "ds").agg(
        F.countDistinct("order_id").alias("payment_count_1d"), F.sum("sku_num").alias("payment_num_1d"),
        F.sum("split_payment_amount").cast("decimal(16,2)").alias("payment_amount_1d"))
        .select("user_id", "payment_count_1d", "payment_num_1d", "payment_amount_1d", "ds"))


def province_order_1d(feed: Feed, day) -> DataFrame:
    return orders_by_province(facts.fact_order_detail(feed, day), dim_province(feed, day))


def orders_by_province(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    agg = lines.groupBy("province_id", "ds").agg(
        F.countDistinct("order_id").alias("order_count_1d"),
        F.sum("split_original_amount").cast("decimal(16,2)").alias("order_original_amount_1d"),
        F.sum("split_activity_amount").cast("decimal(16,2)").alias("activity_reduce_amount_1d"),
        F.sum("split_coupon_amount").cast("decimal(16,2)").alias("coupon_reduce_amount_1d"),
        F.sum("split_total_amount").cast("decimal(16,2)").alias("order_total_amount_1d"))
    prov = provinces.select(F.col("id").alias("province_id"), "province_name", "area_code", "iso_code", "iso_3166_2", "ds")
    j = agg.join(prov, ["province_id", "ds"], "left")
    return j.select("province_id", "province_name", "area_code", "iso_code", "iso_3166_2", "order_count_1d",
                    "order_original_amount_1d", "activity_reduce_amount_1d", "coupon_reduce_amount_1d",
                    "order_total_amount_1d", "ds")


def user_coupon_used_1d(feed: Feed, day) -> DataFrame:
    return coupons_by_user(facts.fact_coupon_used(feed, day), dim_coupon(feed, day))


def coupons_by_user(used: DataFrame, coupons: DataFrame) -> DataFrame:
    agg = used.groupBy("user_id", "coupon_id", "ds").agg(F.count(F.lit(1)).alias("used_count_1d"))
    cp = coupons.select(F.col("id").alias("coupon_id"), "coupon_name",
                                      F.col("coupon_type").alias("coupon_type_code"), "coupon_type_name",
                                      "benefit_rule", "ds")
    j = agg.join(cp, ["coupon_id", "ds"], "left")
    return j.select("user_id", "coupon_id", "coupon_name", "coupon_type_code", "coupon_type_name", "benefit_rule",
                    "used_count_1d", "ds")


def sku_favor_add_1d(feed: Feed, day) -> DataFrame:
    return favors_by_sku(facts.fact_favor_add(feed, day), dim_sku(feed, day))


def favors_by_sku(favors: DataFrame, sku: DataFrame) -> DataFrame:
    agg = favors.groupBy("sku_id", "ds").agg(F.count(F.lit(1)).alias("favor_add_count_1d"))
    j = agg.join(sku.select(F.col("id").alias("sku_id"), *SKU_ATTRS, "ds"), ["sku_id", "ds"], "left")
    return j.select("sku_id", *SKU_ATTRS, "favor_add_count_1d", "ds")


SESSION_KEYS = ["session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel"]


def session_page_views(records: DataFrame, first_day, last_day) -> DataFrame:
    """``session_page_view_1d`` of every day in the range."""
    return views_by_session(facts.page_views(records, first_day, last_day))


def views_by_session(views: DataFrame) -> DataFrame:
    return views.groupBy(*SESSION_KEYS, "ds").agg(
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("during_time_1d"),
        F.count(F.lit(1)).alias("page_count_1d")).select(*SESSION_KEYS, "during_time_1d", "page_count_1d", "ds")


def session_page_view_1d(records: DataFrame, day) -> DataFrame:
    return session_page_views(records, day, day)


def visitor_page_view_1d(records: DataFrame, day) -> DataFrame:
    return views_by_visitor(facts.page_views(records, day, day))


def views_by_visitor(views: DataFrame) -> DataFrame:
    keys = ["mid_id", "brand", "model", "operate_system", "page_id"]
    return views.groupBy(*keys, "ds").agg(
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("during_time_1d"),
        F.count(F.lit(1)).alias("view_count_1d")).select(*keys, "during_time_1d", "view_count_1d", "ds")


def user_login_td(records: DataFrame, day) -> DataFrame:
    """First and last login day per user up to D, from the login facts of every day."""
    lg = facts.logins(records, "1970-01-01", day)
    return lg.groupBy("user_id").agg(F.min("date_id").alias("login_date_first"),
                                     F.max("date_id").alias("login_date_last"),
                                     F.count(F.lit(1)).alias("login_count_td")).withColumn("ds", lit_date(day))


def login_history(before: DataFrame, logins: DataFrame, day) -> DataFrame:
    """``user_login_td`` of ``day`` from that of the day before and the day's logins."""
    new = logins.select("user_id", F.col("date_id").alias("login_date_first"), F.col("date_id").alias("login_date_last"),
                        F.lit(1).cast("bigint").alias("login_count_td"))
    return before.select(*new.columns).unionByName(new).groupBy("user_id").agg(
        F.min("login_date_first").alias("login_date_first"), F.max("login_date_last").alias("login_date_last"),
        F.sum("login_count_td").alias("login_count_td")).withColumn("ds", lit_date(day))


# -- entry points taking (spark, base) ----------------------------------------

def user_sku_order_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_sku_order_1d(feed_of(spark, base), day)


def user_order_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_order_1d(feed_of(spark, base), day)


def user_cart_add_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_cart_add_1d(feed_of(spark, base), day)


def user_payment_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_payment_1d(feed_of(spark, base), day)


def province_order_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return province_order_1d(feed_of(spark, base), day)


def user_coupon_used_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_coupon_used_1d(feed_of(spark, base), day)


def sku_favor_add_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return sku_favor_add_1d(feed_of(spark, base), day)


def session_page_view_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return session_page_view_1d(log_records(spark, base), day)


def visitor_page_view_1d_from(spark, base, day=DEFAULT_RUN_DAY):
    return visitor_page_view_1d(log_records(spark, base), day)


def user_sku_order_nd_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_sku_order_nd(feed_of(spark, base), day)


def user_login_td_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_login_td(log_records(spark, base), day)


# -- reference SQL (DuckDB) for the default run day ----------------------------------------


_D = DEFAULT_RUN_DAY

USER_ORDER_1D_SQL = f"""
with lines as ({facts.FACT_ORDER_DETAIL_SQL})
select user_id, count(distinct order_id) order_count_1d, sum(sku_num) order_num_1d,
  cast(sum(split_original_amount) as decimal(16,2)) order_original_amount_1d,
  cast(sum(split_activity_amount) as decimal(16,2)) activity_reduce_amount_1d,
  cast(sum(split_coupon_amount) as decimal(16,2)) coupon_reduce_amount_1d,
  cast(sum(split_total_amount) as decimal(16,2)) order_total_amount_1d, date '{_D}' ds
from lines group by user_id
"""

SESSION_PAGE_VIEW_1D_SQL = f"""
with pv as ({facts.PAGE_VIEW_LOG_SQL})
select session_id, mid_id, brand, model, operate_system, version_code, channel,
  cast(coalesce(sum(during_time), 0) as bigint) during_time_1d, count(*) page_count_1d, date '{_D}' ds
from pv group by all
"""

VISITOR_PAGE_VIEW_1D_SQL = f"""
with pv as ({facts.PAGE_VIEW_LOG_SQL})
select mid_id, brand, model, operate_system, page_id,
  cast(coalesce(sum(during_time), 0) as bigint) during_time_1d, count(*) view_count_1d, date '{_D}' ds
from pv group by all
"""
