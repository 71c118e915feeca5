"""Which visit led to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import as_long, as_money, biz_day_of_ms, ms_to_ts
from quayside.plans.common import feed_of
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import Feed

DAY_MS = 86_400_000


def order_attribution(feed: Feed, records: DataFrame, look_back_days: int = 7) -> DataFrame:
    """Each order with the buyer's latest visit before it, and the latest search among those visits.

    Only visits of the order's own day are compared with it one by one. Of each
    earlier day the latest visit is enough, so busy buyers cost no more than
    ``look_back_days`` rows an order. Orders without visits have nulls.
    """
    orders = feed.table("shop", "order_info").select(
        as_long("id").alias("order_id"), as_long("user_id").alias("user_id"), ms_to_ts("create_time").alias("order_time"),
        as_money("total_amount").alias("order_amount"), as_long("create_time").alias("at"))
    orders = orders.withColumn("uid", F.col("user_id").cast("string")).withColumn("day", biz_day_of_ms(F.col("at")))
    page = F.col("page")
    word = F.when((page["last_page_id"] == "search") & (page["item_type"] == "keyword"), F.lower(F.trim(page["item"])))
    visits = records.where("page is not null and common.uid is not null and ts is not null").select(
        F.col("common.uid").alias("uid"), biz_day_of_ms(F.col("ts")).alias("day"), "ts",
        F.struct("ts", "common.sid", page["page_id"].alias("page_id"), "common.ch").alias("touch"),
        F.when(word != "", F.struct("ts", word.alias("word"))).alias("search"))
    latest = [F.max("touch").alias("touch"), F.max("search").alias("search")]

    same_day = orders.join(visits, ["uid", "day"]).where("ts <= at")
    days_before = F.explode(F.sequence(F.date_sub("day", look_back_days), F.date_sub("day", 1)))
    earlier = (orders.select("order_id", "uid", "at", days_before.alias("day"))
               .join(visits.groupBy("uid", "day").agg(*latest), ["uid", "day"]))
    oldest = F.col("at") - look_back_days * DAY_MS
    found = (same_day.select("order_id", "at", "touch", "search").union(earlier.select("order_id", "at", "touch", "search"))
             .select("order_id", *[F.when(F.col(c)["ts"] >= oldest, F.col(c)).alias(c) for c in ("touch", "search")])
             .groupBy("order_id").agg(*latest))
    return orders.join(found, "order_id", "left").select(
        "order_id", "user_id", "order_time", "order_amount", F.timestamp_millis("touch.ts").alias("touch_time"),
        F.col("touch.sid").alias("session_id"), F.col("touch.ch").alias("channel"), F.col("touch.page_id").alias("page_id"),
        F.col("search.word").alias("search_word"))


def order_attribution_from(spark, base):
    return order_attribution(feed_of(spark, base), log_records(spark, base))
