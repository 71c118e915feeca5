"""Report layer of the retail warehouse: the thirteen daily reports.

Look-back periods (1, 7 and 30 days) are produced by tagging each input row
with the periods it falls in and exploding, so one scan of the 30-day input
feeds all three periods; the date bound is a literal that reaches the scan.

Each report has two functions: one works on rows of the lower layers, wherever
they come from; the other, named like the report, computes those rows first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import biz_day_of_ts, lit_date, parse_day, shift_day
from quayside.operators.ranking import top_k_with_ties
from quayside.plans import retail_facts as facts
from quayside.plans import retail_summaries as sums
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.retail_dims import dim_sku
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import Feed

PERIODS = (1, 7, 30)


def expand_periods(df: DataFrame, day, periods=PERIODS, day_col: str = "ds") -> DataFrame:
    """Repeat each row once per look-back period it falls in (``recent_days``)."""
    d = parse_day(day)
    tags = F.array(*[F.when(F.col(day_col) >= lit_date(shift_day(d, -(n - 1))), F.lit(n)) for n in periods])
    return (df.where(F.col(day_col).between(lit_date(shift_day(d, -(max(periods) - 1))), lit_date(d)))
            .withColumn("recent_days", F.explode(F.array_compact(tags))))


def traffic_stats_by_channel(records: DataFrame, day) -> DataFrame:
    d = parse_day(day)
    return traffic_of(sums.session_page_views(records, shift_day(d, -29), d), d)


def traffic_of(sessions: DataFrame, day) -> DataFrame:
    d = parse_day(day)
    x = expand_periods(sessions, d)
    out = x.groupBy("recent_days", "channel").agg(
        F.countDistinct("mid_id").alias("uv_count"),
        (F.avg("during_time_1d") / 1000).cast("bigint").alias("avg_duration_sec"),
        F.avg("page_count_1d").cast("bigint").alias("avg_page_count"),
        F.count(F.lit(1)).alias("sv_count"),
        F.round(F.sum(F.when(F.col("page_count_1d") == 1, 1).otherwise(0)) / F.count(F.lit(1)), 2)
        .cast("decimal(16,2)").alias("bounce_rate"))
    return out.select(lit_date(d).alias("dt"), F.col("recent_days").cast("int"), "channel", "uv_count",
                      "avg_duration_sec", "avg_page_count", "sv_count", "bounce_rate")


def page_path(records: DataFrame, day) -> DataFrame:
    return paths_of(facts.page_views(records, day, day), day)


def paths_of(views: DataFrame, day) -> DataFrame:
    w = Window.partitionBy("session_id").orderBy("view_time", "page_id", "last_page_id")
    steps = (views.withColumn("rn", F.row_number().over(w))
             .withColumn("next_page", F.lead("page_id").over(w)))
    src = F.concat(F.lit("step-"), F.col("rn"), F.lit(":"), F.col("page_id"))
    tgt = F.when(F.col("next_page").isNull() & F.lead("rn").over(w).isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("step-"), F.col("rn") + 1, F.lit(":"), F.col("next_page")))
    edges = steps.select(src.alias("source"), tgt.alias("target"))
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("path_count")) \
        .select(lit_date(day).alias("dt"), "source", "target", "path_count")


def user_change(records: DataFrame, day) -> DataFrame:
    d = parse_day(day)
    return user_change_of(sums.user_login_td(records, d), sums.user_login_td(records, shift_day(d, -1)), d)


def user_change_of(logins: DataFrame, logins_before: DataFrame, day) -> DataFrame:
    d = parse_day(day)
    today = logins.select("user_id", F.col("login_date_last").alias("last_today"))
    yest = logins_before.select("user_id", F.col("login_date_last").alias("last_before"))
    j = today.join(yest, "user_id", "left")
    churn = F.sum(F.when(F.col("last_today") == lit_date(shift_day(d, -7)), 1).otherwise(0))
    back = F.sum(F.when((F.col("last_today") == lit_date(d))
                        & (F.col("last_before") <= lit_date(shift_day(d, -8))), 1).otherwise(0))
    return j.agg(churn.cast("bigint").alias("user_churn_count"), back.cast("bigint").alias("user_back_count")) \
        .select(lit_date(d).alias("dt"), F.coalesce("user_churn_count", F.lit(0)).cast("bigint").alias("user_churn_count"),
                F.coalesce("user_back_count", F.lit(0)).cast("bigint").alias("user_back_count"))


def user_stats(records: DataFrame, day) -> DataFrame:
    return user_stats_of(sums.user_login_td(records, day), day)


def user_stats_of(logins: DataFrame, day) -> DataFrame:
    d = parse_day(day)
    x = expand_periods(logins, d, day_col="login_date_last")
    start = F.date_sub(lit_date(d), F.col("recent_days") - 1)
    out = x.groupBy("recent_days").agg(
        F.sum(F.when(F.col("login_date_first") >= start, 1).otherwise(0)).cast("bigint").alias("new_user_count"),
        F.count(F.lit(1)).alias("active_user_count"))
    return out.select(lit_date(d).alias("dt"), F.col("recent_days").cast("int"), "new_user_count", "active_user_count")


def user_action_funnel(feed: Feed, records: DataFrame, day) -> DataFrame:
    d = parse_day(day)
    return funnel_of(sums.visitor_page_view_1d(records, d), sums.user_cart_add_1d(feed, d), sums.user_order_1d(feed, d),
                     sums.user_payment_1d(feed, d), d)


def funnel_of(visitors: DataFrame, carts: DataFrame, orders: DataFrame, pays: DataFrame, day) -> DataFrame:
    visits = visitors.agg(
        F.count(F.when(F.col("page_id") == "home", 1)).alias("home_count"),
        F.count(F.when(F.col("page_id") == "good_detail", 1)).alias("good_detail_count"))
    carts = carts.agg(F.count(F.lit(1)).alias("cart_count"))
    orders = orders.agg(F.count(F.lit(1)).alias("order_count"))
    pays = pays.agg(F.count(F.lit(1)).alias("payment_count"))
    # four one-row aggregates combined on a constant key (each side has exactly one row)
    one = F.lit(1)
    j = (visits.withColumn("_k", one).join(carts.withColumn("_k", one), "_k")
         .join(orders.withColumn("_k", one), "_k").join(pays.withColumn("_k", one), "_k"))
    return j.select(lit_date(day).alias("dt"), F.lit(1).alias("recent_days"), "home_count", "good_detail_count",
                    "cart_count", "order_count", "payment_count")


def consecutive_order_users(feed: Feed, day) -> DataFrame:
    d = parse_day(day)
    return order_streaks_of(sums.user_order_days(feed, shift_day(d, -6), d), d)


def order_streaks_of(user_orders: DataFrame, day) -> DataFrame:
    """From the day rows of the last 7 days."""
    days = user_orders.where(F.col("user_id").isNotNull()).select("user_id", "ds").distinct()
    w = Window.partitionBy("user_id").orderBy("ds")
    streak = days.withColumn("ds2", F.lead("ds", 2).over(w)) \
        .where(F.datediff("ds2", "ds") == 2).select("user_id").distinct()
    return streak.agg(F.count(F.lit(1)).alias("order_continuously_user_count")) \
        .select(lit_date(day).alias("dt"), F.lit(7).alias("recent_days"), "order_continuously_user_count")


def _latest(name: str):
    """The newest name of a group, so that a brand or category renamed since stays one row."""
    return F.max_by(name, F.struct("ds", name)).alias(name)


def repeat_purchase_by_brand(feed: Feed, day) -> DataFrame:
    return repeat_purchase_of(sums.user_sku_orders(feed, day), day)


def repeat_purchase_of(pairs: DataFrame, day) -> DataFrame:
    per_user = pairs.groupBy("user_id", "tm_id").agg(F.sum("order_count_30d").alias("n"), _latest("tm_name"), F.max("ds").alias("ds"))
    out = per_user.groupBy("tm_id").agg(
        _latest("tm_name"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).alias("repeat"),
        F.sum(F.when(F.col("n") >= 1, 1).otherwise(0)).alias("buyers"))
    rate = F.when(F.col("buyers") > 0, F.round(F.col("repeat") / F.col("buyers"), 2)).cast("decimal(16,2)")
    return out.select(lit_date(day).alias("dt"), F.lit(30).alias("recent_days"), "tm_id", "tm_name",
                      rate.alias("order_repeat_rate"))


BRAND = ["tm_id", "tm_name"]
CATEGORY = ["category1_id", "category1_name", "category2_id", "category2_name", "category3_id", "category3_name"]


def _order_stats(feed: Feed, day, keys: list[str]) -> DataFrame:
    d = parse_day(day)
    return order_stats_of(sums.user_sku_order_days(feed, shift_day(d, -29), d), d, keys,
                          lambda pairs: sums.with_sku_attributes(feed, pairs, d))


def order_stats_of(daily: DataFrame, day, keys: list[str], with_attributes) -> DataFrame:
    """Order lines and buyers per group for 1, 7 and 30 days from one pass over the 30-day
    user-SKU rows: per pair the three counts and the SKU's attributes, then one row per period.
    ``keys`` are ids, each followed by its name."""
    d = parse_day(day)
    c = F.col("order_count_1d")
    per_pair = daily.groupBy("user_id", "sku_id").agg(
        F.sum(F.when(F.col("ds") == lit_date(d), c)).alias("c1"),
        F.sum(F.when(F.col("ds") >= lit_date(shift_day(d, -6)), c)).alias("c7"),
        F.sum(c).alias("c30"), F.max("ds").alias("ds"))
    j = with_attributes(per_pair)
    periods = F.explode(F.array(*[F.struct(F.lit(n).alias("recent_days"), F.col(col).alias("cnt"))
                                  for n, col in ((1, "c1"), (7, "c7"), (30, "c30"))])).alias("p")
    allp = j.select("user_id", "ds", *keys, periods).select("user_id", "ds", *keys, "p.*").where(F.col("cnt") > 0)
    out = allp.groupBy("recent_days", *keys[::2]).agg(*map(_latest, keys[1::2]), F.sum("cnt").cast("bigint").alias("order_count"),
                                                 F.countDistinct("user_id").alias("order_user_count"))
    return out.select(lit_date(day).alias("dt"), F.col("recent_days").cast("int"), *keys, "order_count",
                      "order_user_count")


def order_stats_by_brand(feed: Feed, day) -> DataFrame:
    return _order_stats(feed, day, BRAND)


def order_stats_by_category(feed: Feed, day) -> DataFrame:
    return _order_stats(feed, day, CATEGORY)


def cart_top_skus_by_category(feed: Feed, day) -> DataFrame:
    return cart_top_of(facts.fact_cart_snapshot(feed, day), dim_sku(feed, day), day)


def cart_top_of(carts: DataFrame, skus: DataFrame, day) -> DataFrame:
    per_sku = carts.groupBy("sku_id").agg(F.sum("sku_num").alias("cart_num"))
    sku = skus.select(F.col("id").alias("sku_id"), "sku_name", "category1_id", "category1_name",
                      "category2_id", "category2_name", "category3_id", "category3_name")
    j = per_sku.join(sku, "sku_id", "left")
    top = top_k_with_ties(j, ["category1_id", "category2_id", "category3_id"], [F.col("cart_num").desc()], 3)
    return top.select(lit_date(day).alias("dt"), "category1_id", "category1_name", "category2_id", "category2_name",
                      "category3_id", "category3_name", "sku_id", "sku_name", "cart_num", F.col("rk").cast("int"))


def favor_top_skus_by_brand(feed: Feed, day) -> DataFrame:
    return favor_top_of(sums.sku_favor_add_1d(feed, day), day)


def favor_top_of(favors: DataFrame, day) -> DataFrame:
    top = top_k_with_ties(favors, ["tm_id"], [F.col("favor_add_count_1d").desc()], 3)
    return top.select(lit_date(day).alias("dt"), "tm_id", "tm_name", "sku_id", "sku_name", "favor_add_count_1d",
                      F.col("rk").cast("int"))


def order_to_pay_interval(feed: Feed, day) -> DataFrame:
    return pay_interval_of(facts.fact_trade_flow(feed, day), day)


def pay_interval_of(orders: DataFrame, day) -> DataFrame:
    flow = orders.where(biz_day_of_ts(F.col("payment_time")) == lit_date(day))
    secs = F.unix_timestamp("payment_time") - F.unix_timestamp("order_time")
    return flow.agg(F.avg(secs).cast("bigint").alias("order_to_pay_interval_avg")) \
        .select(lit_date(day).alias("dt"), "order_to_pay_interval_avg")


def coupon_stats(feed: Feed, day) -> DataFrame:
    return coupon_stats_of(sums.user_coupon_used_1d(feed, day), day)


def coupon_stats_of(used: DataFrame, day) -> DataFrame:
    out = used.groupBy("coupon_id", "coupon_name").agg(F.sum("used_count_1d").cast("bigint").alias("used_count"),
                                                       F.countDistinct("user_id").alias("used_user_count"))
    return out.select(lit_date(day).alias("dt"), "coupon_id", "coupon_name", "used_count", "used_user_count")


# -- entry points taking (spark, base) ----------------------------------------

def traffic_stats_by_channel_from(spark, base, day=DEFAULT_RUN_DAY):
    return traffic_stats_by_channel(log_records(spark, base), day)


def page_path_from(spark, base, day=DEFAULT_RUN_DAY):
    return page_path(log_records(spark, base), day)


def user_change_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_change(log_records(spark, base), day)


def user_stats_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_stats(log_records(spark, base), day)


def user_action_funnel_from(spark, base, day=DEFAULT_RUN_DAY):
    return user_action_funnel(feed_of(spark, base), log_records(spark, base), day)


def consecutive_order_users_from(spark, base, day=DEFAULT_RUN_DAY):
    return consecutive_order_users(feed_of(spark, base), day)


def repeat_purchase_by_brand_from(spark, base, day=DEFAULT_RUN_DAY):
    return repeat_purchase_by_brand(feed_of(spark, base), day)


def order_stats_by_brand_from(spark, base, day=DEFAULT_RUN_DAY):
    return order_stats_by_brand(feed_of(spark, base), day)


def order_stats_by_category_from(spark, base, day=DEFAULT_RUN_DAY):
    return order_stats_by_category(feed_of(spark, base), day)


def cart_top_skus_by_category_from(spark, base, day=DEFAULT_RUN_DAY):
    return cart_top_skus_by_category(feed_of(spark, base), day)


def favor_top_skus_by_brand_from(spark, base, day=DEFAULT_RUN_DAY):
    return favor_top_skus_by_brand(feed_of(spark, base), day)


def order_to_pay_interval_from(spark, base, day=DEFAULT_RUN_DAY):
    return order_to_pay_interval(feed_of(spark, base), day)


def coupon_stats_from(spark, base, day=DEFAULT_RUN_DAY):
    return coupon_stats(feed_of(spark, base), day)
