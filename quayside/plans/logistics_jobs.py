"""Runs of the parcel warehouse: the first load and the daily incremental load.

The first load builds every table from all changes up to the end of run day
D; facts are partitioned by event day and history tables by end date, with
open history and open parcels in partition 9999-12-31.

The daily load of D starts from the tables as written for D-1 and applies
only day D's changes: history rows are closed at D-1 and reopened at D,
milestones reached on D are appended, parcels touched on D are re-derived and
moved to their close day, and summaries are rebuilt from the updated facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import OPEN_END, day_end_ms, day_start_ms, lit_date, parse_day, shift_day
from quayside.operators.tables import DAY_COUNT_SCHEMA
from quayside.plans import logistics_summaries as sums
from quayside.plans import logistics_warehouse as wh
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.sources import storage
from quayside.sources.cdc import Feed

DIMENSIONS = {"dim_complex": wh.dim_complex, "dim_organ": wh.dim_organ, "dim_region": wh.dim_region,
              "dim_courier": wh.dim_courier, "dim_shift": wh.dim_shift, "dim_truck_driver": wh.dim_truck_driver,
              "dim_truck": wh.dim_truck}
HISTORY = {"scd2_tms_user": wh.scd2_tms_user, "scd2_user_address": wh.scd2_user_address}
FACTS = {"parcel_ordered": wh.parcel_ordered, "parcel_milestones": wh.parcel_milestones,
         "parcel_process": wh.parcel_process, "transport_finished": wh.transport_finished, "hub_scans": wh.hub_scans}


def first_load_tables(feed: Feed, day) -> dict[str, DataFrame]:
    """Dimensions, history and facts of the first load (summaries follow from them)."""
    tables = {}
    for group in (DIMENSIONS, HISTORY, FACTS):
        tables.update({name: fn(feed, day) for name, fn in group.items()})
    return tables


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, day) -> list[tuple]:
    """Replace each table's content with the given rows, partitioned by ``ds``.

    Tables are written to a new version folder; ``current`` names the version
    readers use, so a reader never sees a half-written table. Row counts are
    read from the written files.
    """
    import uuid
    rows = []
    for name, df in tables.items():
        target = f"{out_dir}/{name}/v-{parse_day(day).isoformat()}-{uuid.uuid4().hex[:8]}"
        df.write.mode("overwrite").partitionBy("ds").parquet(target)
        storage.write_text(spark, f"{target}/_schema.json", df.schema.json())
        storage.write_text(spark, f"{out_dir}/{name}/current", target)
        rows.append((name, parse_day(day), spark.read.schema(df.schema).parquet(target).count()))
    return rows


def _load(spark: SparkSession, feed: Feed, out_dir: str, day, tables: dict[str, DataFrame]) -> DataFrame:
    """Write dimensions, history and facts, then the summaries from the tables just written."""
    rows = _write_all(spark, tables, out_dir, day)
    feed.derived = {(name, str(day)): read_current(spark, out_dir, name) for name in tables}
    rows += _write_all(spark, {name: fn(feed, day) for name, fn in sums.SUMMARIES.items()}, out_dir, day)
    return spark.createDataFrame(rows, DAY_COUNT_SCHEMA)


def read_current(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """The version of a table that readers use (an empty table keeps its schema)."""
    import json

    from pyspark.sql.types import StructType
    target = storage.read_text(spark, f"{out_dir}/{name}/current")
    if target is None:
        return None
    target = target.strip()
    schema = StructType.fromJson(json.loads(storage.read_text(spark, f"{target}/_schema.json")))
    return spark.read.schema(schema).parquet(target)


def logistics_first_load(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    feed = feed_of(spark, base)
    feed.pin(day)
    try:
        return _load(spark, feed, out_dir, day, first_load_tables(feed, day))
    finally:
        feed.unpin()


# -- daily forms -----------------------------------------------------------------

def _history_daily(feed: Feed, previous: DataFrame, name: str, day) -> DataFrame:
    """One daily merge of a history table from D's last change per row."""
    d = parse_day(day)
    table = {"scd2_tms_user": "user_info", "scd2_user_address": "user_address"}[name]
    changes = feed.changes("tms", table).where(
        (F.col("ts_ms") >= F.lit(day_start_ms(d))) & (F.col("ts_ms") < F.lit(day_end_ms(d))))
    last = changes.groupBy("row_key").agg(F.max_by(F.struct("op", "after"), F.struct("ts_ms", "msg_offset")).alias("w"))
    touched = last.select(F.col("row_key").cast("bigint").alias("_touched"))
    # new open rows: the first-load derivation restricted to rows current at D and changed on D
    full_today = HISTORY[name](feed, d).where(F.col("start_date") == lit_date(d))
    opened = full_today.join(touched, full_today["id"] == touched["_touched"], "left_semi")
    is_open = F.col("end_date") == F.lit(OPEN_END).cast("date")
    prev_touched = previous.join(touched, previous["id"] == touched["_touched"], "left_semi")
    untouched = previous.join(touched, previous["id"] == touched["_touched"], "left_anti")
    closed = prev_touched.withColumn("end_date", F.when(is_open & (F.col("start_date") < lit_date(d)),
                                                        lit_date(shift_day(d, -1))).otherwise(F.col("end_date")))
    closed = closed.where(~(is_open & (F.col("start_date") >= lit_date(d)))).withColumn("ds", F.col("end_date"))
    return untouched.unionByName(closed).unionByName(opened)


def _append_new(previous: DataFrame, today: DataFrame, keys: list[str]) -> DataFrame:
    new = today.join(previous.select(*keys), keys, "left_anti")
    return previous.unionByName(new)


def daily_load_tables(spark: SparkSession, feed: Feed, out_dir: str, day) -> dict[str, DataFrame]:
    d = parse_day(day)
    prev = {name: read_current(spark, out_dir, name) for name in (*HISTORY, *FACTS)}
    if any(v is None for v in prev.values()):
        raise RuntimeError(f"daily load of {d} needs the tables of {shift_day(d, -1)} under {out_dir}")
    tables: dict[str, DataFrame] = {name: fn(feed, d) for name, fn in DIMENSIONS.items()}
    for name in HISTORY:
        tables[name] = _history_daily(feed, prev[name], name, d)
    day_col = F.col("ds") == lit_date(d)
    tables["parcel_milestones"] = _append_new(prev["parcel_milestones"],
                                              wh.parcel_milestones(feed, d).where(day_col), ["id", "milestone"])
    # Parcels or cargo changed on D are re-derived; rows of untouched parcels stay as written.
    in_day = (F.col("ts_ms") >= F.lit(day_start_ms(d))) & (F.col("ts_ms") < F.lit(day_end_ms(d)))
    changed = (feed.changes("tms", "order_info").where(in_day).select(F.col("row_key").cast("bigint").alias("order_id"))
               .unionByName(feed.changes("tms", "order_cargo").where(in_day)
                            .select(F.coalesce(F.col("after")["order_id"], F.col("before")["order_id"])
                                    .cast("bigint").alias("order_id"))).distinct())
    for name in ("parcel_ordered", "parcel_process"):
        previous = prev[name].join(changed, "order_id", "left_anti")
        fresh = FACTS[name](feed, d).join(changed, "order_id", "left_semi")
        tables[name] = previous.unionByName(fresh)
    tables["transport_finished"] = _append_new(prev["transport_finished"],
                                               wh.transport_finished(feed, d).where(day_col), ["id"])
    tables["hub_scans"] = _append_new(prev["hub_scans"], wh.hub_scans(feed, d).where(day_col), ["id", "scan_kind"])
    return tables


def logistics_daily_load(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    """Daily load of D on top of the tables written for D-1 (first-loaded when absent)."""
    d = parse_day(day)
    if read_current(spark, out_dir, "parcel_process") is None:
        logistics_first_load(spark, base, out_dir, shift_day(d, -1))
    feed = feed_of(spark, base)
    feed.pin(d)
    try:
        return _load(spark, feed, out_dir, d, daily_load_tables(spark, feed, out_dir, d))
    finally:
        feed.unpin()


def _scratch(spark, name):
    from quayside.session import scratch_dir
    return scratch_dir(spark, name)


def logistics_first_load_from(spark, base, day=DEFAULT_RUN_DAY):
    return logistics_first_load(spark, base, _scratch(spark, "logistics"), day)


def logistics_daily_load_from(spark, base, day=DEFAULT_RUN_DAY):
    return logistics_daily_load(spark, base, _scratch(spark, "logistics"), day)
