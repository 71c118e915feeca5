"""How well parcels are delivered on each route between provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import as_long, flexible_utc_to_ts, lit_date, shift_day
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.logistics_warehouse import parcel_milestones
from quayside.sources.cdc import Feed


def parcel_route_service(feed: Feed, day=DEFAULT_RUN_DAY, days: int = 30) -> DataFrame:
    """Parcels delivered in the period by route: how many, hours from their creation, and how many came late.

    A parcel counts once, whatever the number of its cargo items. Those without a
    readable creation time count, but give no hours. Unknown provinces form routes
    of their own. Median and 90 % mark are hours that occurred.
    """
    created = feed.tms("order_info", day).select(as_long("id").alias("order_id"), flexible_utc_to_ts(F.col("create_time")).alias("created"))
    delivered = (parcel_milestones(feed, day).where("milestone = 'delivered'")
                 .where(F.col("ds").between(lit_date(shift_day(day, 1 - days)), lit_date(day)))
                 .groupBy("order_id").agg(*[F.first(c).alias(c) for c in (
                     "sender_province_id", "receiver_province_id", "milestone_time", "estimate_arrive_time")]))
    hours = (F.unix_millis("milestone_time") - F.unix_millis("created")) / 3_600_000
    parcels = delivered.join(created, "order_id", "left").withColumn("hours", hours)
    late = F.count_if(F.coalesce(F.col("milestone_time") > F.col("estimate_arrive_time"), F.lit(False)))

    def mark(share: float):
        return F.expr(f"percentile_disc({share}) within group (order by hours)")

    return parcels.groupBy("sender_province_id", "receiver_province_id").agg(
        F.count("*").alias("parcels"), F.avg("hours").alias("avg_hours"), mark(0.5).alias("median_hours"), mark(0.9).alias("p90_hours"),
        late.alias("late_parcels"), (late / F.count("*")).alias("late_rate"), lit_date(day).alias("ds"))


def parcel_route_service_from(spark, base, day=DEFAULT_RUN_DAY):
    return parcel_route_service(feed_of(spark, base), day)
