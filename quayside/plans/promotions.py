"""Service-desk promotion dashboard, SKU diagnosis and login cohorts.

Promotion measures are computed per side and combined per activity: coupon
uses are counted once per use, and the amount sent is (uses x the sum of the
activity's rule amounts), which equals summing over distinct (use, rule)
pairs. Nothing is summed over the rules x SKUs x uses detail rows, so hot
activities never multiply rows; the detail table is only produced as the
dashboard's drill-down output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import as_long, as_money, biz_day_of_ms, lit_date, ms_to_ts, parse_day, shift_day
from quayside.operators.reconcile import reconcile
from quayside.operators.tables import COUNT_SCHEMA, publish_tables
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.retail_facts import logins
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import Feed

REDEEMED = "1403"
PAYMENT_SUCCESS = "1602"
RUNNING, ENDED = "进行中", "已结束"
PAID_MORE_NOTE, NORMAL_NOTE = "包含历史发送优惠的支付订单", "正常"


def _activities(feed: Feed, day, activity_type=None) -> DataFrame:
    a = feed.shop("activity_info", day)
    if activity_type is not None:
        a = a.where(F.col("activity_type") == activity_type)
    d = lit_date(day)
    status = F.when((d >= biz_day_of_ms(F.col("start_time"))) & (d <= biz_day_of_ms(F.col("end_time"))),
                    F.lit(RUNNING)).otherwise(F.lit(ENDED))
    return a.select(as_long("id").alias("activity_id"), "activity_name", "activity_type", status.alias("activity_status"))


def _coupon_uses(feed: Feed, day) -> DataFrame:
    """Coupon uses with their activity and whether their order is paid."""
    cps = feed.shop("coupon_info", day).select(F.col("id").alias("coupon_id"), as_long("activity_id").alias("activity_id"))
    uses = feed.shop("coupon_use", day)
    paid = (feed.shop("payment_info", day).where(F.col("payment_status") == PAYMENT_SUCCESS)
            .select(F.col("order_id").alias("_paid_order")).distinct())
    j = uses.join(cps, "coupon_id").join(paid, uses["order_id"] == paid["_paid_order"], "left")
    return j.select("activity_id", as_long("id").alias("coupon_use_id"), as_long("user_id").alias("user_id"),
                    ms_to_ts("get_time").alias("send_time"), ms_to_ts("used_time").alias("verify_time"),
                    "coupon_status", as_long("order_id").alias("order_id"),
                    F.col("_paid_order").isNotNull().alias("is_paid"),
                    biz_day_of_ms(F.col("get_time")).alias("send_day"))


def promo_detail(feed: Feed, day=DEFAULT_RUN_DAY, activity_type=None) -> DataFrame:
    acts = _activities(feed, day, activity_type)
    rules = feed.shop("activity_rule", day).select(as_long("activity_id").alias("activity_id"),
                                                   as_long("id").alias("activity_rule_id"),
                                                   as_money("benefit_amount").alias("discount_amount"))
    sku = feed.shop("sku_info", day).select(F.col("id").alias("_sku"), "sku_name", as_money("price").alias("original_price"))
    skus = feed.shop("activity_sku", day).select(as_long("activity_id").alias("activity_id"),
                                                 F.col("sku_id").alias("_sku"))
    skus = skus.join(sku, "_sku", "left").select("activity_id", as_long("_sku").alias("sku_id"), "sku_name",
                                                 "original_price")
    uses = _coupon_uses(feed, day)
    j = acts.join(rules, "activity_id", "left").join(skus, "activity_id", "left").join(uses, "activity_id", "left")
    return j.select(
        "activity_id", "activity_name", "activity_type", "activity_rule_id", "discount_amount", "sku_id", "sku_name",
        "original_price", (F.col("original_price") - F.col("discount_amount")).cast("decimal(16,2)").alias("estimated_price"),
        "coupon_use_id", "user_id", "send_time", "verify_time", "coupon_status", "order_id", "is_paid",
        "activity_status", "send_day", F.datediff(lit_date(day), F.col("send_day")).alias("days_since_send"))


def _per_activity_uses(feed: Feed, day, activity_type=None) -> DataFrame:
    acts = _activities(feed, day, activity_type)
    uses = _coupon_uses(feed, day).withColumn("days_since_send", F.datediff(lit_date(day), F.col("send_day")))
    rules = feed.shop("activity_rule", day).groupBy(as_long("activity_id").alias("activity_id")).agg(
        F.sum(as_money("benefit_amount")).alias("rule_amount"), F.count(F.lit(1)).alias("rule_count"))

    def within(n):
        return F.countDistinct(F.when(F.col("days_since_send") <= n, F.col("coupon_use_id")))

    u = uses.groupBy("activity_id").agg(
        within(1).alias("send_count_1d"), within(7).alias("send_count_7d"), within(30).alias("send_count_30d"),
        F.countDistinct("coupon_use_id").alias("total_send_count"),
        F.countDistinct(F.when(F.col("coupon_status") == REDEEMED, F.col("coupon_use_id"))).alias("verify_count"),
        F.countDistinct(F.when(F.col("is_paid"), F.col("order_id"))).alias("pay_count"))
    j = acts.join(u, "activity_id", "left").join(rules, "activity_id", "left")
    amount = F.when((F.col("total_send_count") > 0) & (F.col("rule_count") > 0),
                    (F.col("total_send_count") * F.col("rule_amount"))).cast("decimal(16,2)")
    counts = ["send_count_1d", "send_count_7d", "send_count_30d", "total_send_count", "verify_count", "pay_count"]
    return j.select("activity_id", "activity_name", "activity_status",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                    amount.alias("total_send_amount"))


def promo_overview(feed: Feed, day=DEFAULT_RUN_DAY, activity_type=None) -> DataFrame:
    p = _per_activity_uses(feed, day, activity_type)
    return p.select("activity_id", "activity_name", "activity_status", "send_count_30d", "send_count_7d",
                    "send_count_1d", "total_send_amount", "verify_count", "pay_count")


def promo_totals(feed: Feed, day=DEFAULT_RUN_DAY, activity_type=None) -> DataFrame:
    p = _per_activity_uses(feed, day, activity_type)
    return _totals_columns(p.select("activity_id", "activity_name", "total_send_count", "total_send_amount",
                                    F.col("verify_count").alias("total_verify_count"),
                                    F.col("pay_count").alias("total_pay_count")))


def _totals_columns(df: DataFrame) -> DataFrame:
    note = F.when(F.col("total_pay_count") > F.col("total_send_count"), F.lit(PAID_MORE_NOTE)).otherwise(F.lit(NORMAL_NOTE))
    return df.select("activity_id", "activity_name", "total_send_count", "total_send_amount", "total_verify_count",
                     "total_pay_count", note.alias("pay_vs_send_note"))


def promo_totals_from_detail(detail: DataFrame) -> DataFrame:
    """The same totals computed through the detail layer (distinct uses and (use, rule) pairs)."""
    pairs = detail.where(F.col("coupon_use_id").isNotNull() & F.col("activity_rule_id").isNotNull()) \
        .select("activity_id", "coupon_use_id", "activity_rule_id", "discount_amount").distinct() \
        .groupBy("activity_id").agg(F.sum("discount_amount").cast("decimal(16,2)").alias("total_send_amount"))
    per = detail.groupBy("activity_id", "activity_name").agg(
        F.countDistinct("coupon_use_id").alias("total_send_count"),
        F.countDistinct(F.when(F.col("coupon_status") == REDEEMED, F.col("coupon_use_id"))).alias("total_verify_count"),
        F.countDistinct(F.when(F.col("is_paid"), F.col("order_id"))).alias("total_pay_count"))
    return _totals_columns(per.join(pairs, "activity_id", "left"))


def promotion_dashboard_job(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY,
                            activity_type=None) -> DataFrame:
    """Detail, overview and totals as temporary views and tables, then a reconciliation
    of the layered totals against the direct ones; mismatches stop the job."""
    feed = feed_of(spark, base)
    feed.pin(day)
    try:
        return _promotion_tables(spark, feed, out_dir, day, activity_type)
    finally:
        feed.unpin()


def _promotion_tables(spark: SparkSession, feed: Feed, out_dir: str, day, activity_type) -> DataFrame:
    detail = promo_detail(feed, day, activity_type)
    detail.createOrReplaceTempView("promo_detail")
    overview = promo_overview(feed, day, activity_type)
    totals = promo_totals(feed, day, activity_type)
    layered = promo_totals_from_detail(spark.table("promo_detail"))
    measures = ["total_send_count", "total_send_amount", "total_verify_count", "total_pay_count"]
    checks = reconcile(layered, totals, ["activity_id"], measures)
    counts = publish_tables(spark, {"promo_detail": detail, "promo_overview": overview, "promo_totals": totals,
                                    "reconcile_results": checks}, out_dir)
    bad = spark.read.parquet(f"{out_dir}/reconcile_results").where(F.col("status") != "match").count()
    if bad:
        raise RuntimeError(f"layered and direct promotion totals differ for {bad} activities")
    return counts.unionByName(spark.createDataFrame([("mismatches", bad)], COUNT_SCHEMA))


# -- SKU diagnosis --------------------------------------------------------------------

def sku_diagnosis(feed: Feed, day=DEFAULT_RUN_DAY, days: int = 30) -> DataFrame:
    d = parse_day(day)
    lo, hi = lit_date(shift_day(d, -(days - 1))), lit_date(d)

    def in_window(col):
        return biz_day_of_ms(F.col(col)).between(lo, hi)

    skus = feed.shop("sku_info", d).select(as_long("id").alias("sku_id"), "sku_name")
    carts = feed.shop("cart_info", d).where(in_window("create_time")).groupBy(as_long("sku_id").alias("sku_id")) \
        .agg(F.countDistinct("user_id").alias("cart_users"))
    favs = feed.shop("favor_info", d).where(in_window("create_time")).groupBy(as_long("sku_id").alias("sku_id")) \
        .agg(F.countDistinct("user_id").alias("favor_users"))
    orders = feed.shop("order_info", d).select(F.col("id").alias("_order"), F.col("user_id").alias("_user"))
    users = feed.shop("user_info", d).select(F.col("id").alias("_user"), as_long("create_time").alias("_joined"))
    lines = feed.shop("order_detail", d).where(in_window("create_time"))
    lines = lines.join(orders, lines["order_id"] == orders["_order"], "left").join(users, "_user", "left")
    new_buyer = (as_long("create_time") - F.col("_joined")) <= F.lit(30 * 86_400_000)
    sold = lines.groupBy(as_long("sku_id").alias("sku_id")).agg(
        F.sum(as_long("sku_num")).alias("units"), F.sum(as_money("split_total_amount")).cast("decimal(16,2)").alias("sales"),
        F.count(F.lit(1)).alias("_lines"), F.countDistinct("_user").alias("_buyers"),
        F.countDistinct(F.when(new_buyer, F.col("_user"))).alias("_new_buyers"))
    comments = feed.shop("comment_info", d).where(in_window("create_time")).groupBy(as_long("sku_id").alias("sku_id")) \
        .agg(F.count(F.lit(1)).alias("_comments"),
             F.sum(F.when(F.col("appraise") == "1201", 1).otherwise(0)).alias("_good"))
    refunds = feed.shop("order_refund_info", d).where(in_window("create_time")) \
        .groupBy(as_long("sku_id").alias("sku_id")).agg(F.count(F.lit(1)).alias("_refunds"))
    j = (skus.join(carts, "sku_id", "left").join(favs, "sku_id", "left").join(sold, "sku_id", "left")
         .join(comments, "sku_id", "left").join(refunds, "sku_id", "left"))

    def ratio(n, den):
        return F.when(F.coalesce(F.col(den), F.lit(0)) > 0, F.coalesce(F.col(n), F.lit(0)) / F.col(den))

    return j.select("sku_id", "sku_name", F.coalesce("cart_users", F.lit(0)).cast("bigint").alias("cart_users"),
                    F.coalesce("favor_users", F.lit(0)).cast("bigint").alias("favor_users"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce("sales", F.lit(0).cast("decimal(16,2)")).alias("sales"),
                    ratio("_new_buyers", "_buyers").alias("new_customer_ratio"),
                    ratio("_good", "_comments").alias("good_review_rate"),
                    ratio("_refunds", "_lines").alias("refund_rate"))


def new_vs_returning_logins(records: DataFrame) -> DataFrame:
    lg = logins(records, "1970-01-01", "9999-12-30").select("user_id", F.col("date_id").alias("login_day")).distinct()
    first = lg.groupBy("user_id").agg(F.min("login_day").alias("first_day"))
    j = lg.join(first, "user_id")
    return j.groupBy("login_day").agg(
        F.countDistinct(F.when(F.col("first_day") == F.col("login_day"), F.col("user_id"))).alias("new_user_count"),
        F.countDistinct(F.when(F.col("first_day") < F.col("login_day"), F.col("user_id"))).alias("returning_user_count"))


# -- entry points taking (spark, base) ----------------------------------------------------

def promo_detail_from(spark, base, day=DEFAULT_RUN_DAY):
    return promo_detail(feed_of(spark, base), day)


def promo_overview_from(spark, base, day=DEFAULT_RUN_DAY):
    return promo_overview(feed_of(spark, base), day)


def promo_totals_from(spark, base, day=DEFAULT_RUN_DAY):
    return promo_totals(feed_of(spark, base), day)


def promotion_dashboard_job_from(spark, base, day=DEFAULT_RUN_DAY):
    from quayside.session import scratch_dir
    return promotion_dashboard_job(spark, base, scratch_dir(spark, "promotions"), day)


def sku_diagnosis_from(spark, base, day=DEFAULT_RUN_DAY):
    return sku_diagnosis(feed_of(spark, base), day)


def new_vs_returning_logins_from(spark, base):
    return new_vs_returning_logins(log_records(spark, base))
