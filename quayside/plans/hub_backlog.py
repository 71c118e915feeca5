"""How many parcels stand in each hub, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import as_long, day_end_ms, flexible_utc_to_ts, lit_date
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.sources.cdc import Feed

HOUR_MS = 3_600_000


def hub_backlog(feed: Feed, day=DEFAULT_RUN_DAY) -> DataFrame:
    """For every hub and hour of the day: parcels that came and went, that stand there at its end, and wait for sorting.

    A parcel's stay counts until it goes out, however many days ago it began. Each
    stay gives one row for each hour that it touches, at most 24, and these are summed before the shuffle.
    """
    start = day_end_ms(day) - 24 * HOUR_MS
    times = [F.unix_millis(flexible_utc_to_ts(F.col(f"{name}_time"))).alias(name) for name in ("inbound", "sort", "outbound")]
    stays = (feed.tms("order_org_bound", day).select(as_long("org_id").alias("org_id"), *times)
             .where(f"org_id is not null and inbound is not null and inbound < {start + 24 * HOUR_MS}"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    hubs = stays.select("org_id").distinct().select("org_id", hours)
    end = F.lit(start) + (F.col("hour") + 1) * HOUR_MS

    def not_before(name: str):
        return F.col(name).isNull() | (F.col(name) >= end)

    def in_hour(name: str):
        return F.coalesce((F.col(name) >= end - HOUR_MS) & (F.col(name) < end), F.lit(False))

    standing = (F.col("inbound") < end) & not_before("outbound")
    counted = (stays.where(f"outbound is null or outbound >= {start}").select("*", hours)
               .where(in_hour("inbound") | in_hour("outbound") | standing).groupBy("org_id", "hour")
               .agg(F.count_if(in_hour("inbound")).alias("inbound"), F.count_if(in_hour("outbound")).alias("outbound"),
                    F.count_if(standing).alias("standing"), F.count_if(standing & not_before("sort")).alias("unsorted"),
                    F.timestamp_millis(F.min(F.when(standing, F.col("inbound")))).alias("oldest_inbound")))
    return (hubs.join(counted, ["org_id", "hour"], "left").fillna(0, ["inbound", "outbound", "standing", "unsorted"])
            .select("org_id", lit_date(day).alias("ds"), "hour", "inbound", "outbound", "standing", "unsorted", "oldest_inbound"))


def hub_backlog_from(spark, base, day=DEFAULT_RUN_DAY):
    return hub_backlog(feed_of(spark, base), day)
