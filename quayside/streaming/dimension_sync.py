"""Streaming dimension sync: keep dimension tables in step with the change feed.

The feed is read as a stream in delivery order. A change is routed by the rule
(``table_process_dim`` row) current at the change's *time*, and rule rows may
be delivered after the changes they govern. Each micro-batch therefore

* appends its data changes and rule changes to append-only logs
  (``changes/batch=<id>``, ``rules/batch=<id>``; in a warehouse the change log is
  the landed feed),
* routes its own changes by the rule versions known so far, and
* when the batch brings rule changes, re-derives every sink row of the affected
  source tables from the change log under the new rule versions.

Sink rows are one keyed table (sink table, md5 of the configured row-key
column) holding only the configured columns; the latest change per key by
(time, offset) wins and deletes leave tombstones. Dropping or changing a rule
empties its sink table: rows of changes before that never return. Each batch writes version
``sinks/v=<id>`` from version ``id-1``, so a replayed batch rewrites the same
output and a restart from the checkpoint neither loses nor repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans.realtime_cdc import since_reset, table_resets
from quayside.sources import storage
from quayside.streaming.keyed_tables import land_feed, latest_version, live, run_feed_stream

RULE_TABLE = "table_process_dim"
SINK_SCHEMA = ("source_table string, sink_table string, row_key string, columns map<string,string>, "
               "ts_ms bigint, msg_offset bigint, _deleted boolean")


def _log(spark: SparkSession, folder: str, batch_id: int, rows: DataFrame) -> DataFrame:
    """Write this batch's rows to the log and return every logged row up to this batch."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return spark.read.parquet(folder).where(F.col("batch") <= batch_id).drop("batch")


def _rule_versions(rule_log: DataFrame) -> DataFrame:
    w = Window.partitionBy("rule_key").orderBy("ts_ms", "msg_offset")
    return (rule_log.withColumn("_to", F.lead("ts_ms").over(w)).where(F.col("op") != "d")
            .select(F.col("after")["source_table"].alias("source_table"),
                    F.col("after")["sink_table"].alias("sink_table"),
                    F.col("after")["sink_columns"].alias("sink_columns"),
                    F.col("after")["sink_row_key"].alias("sink_row_key"), F.col("ts_ms").alias("_from"), "_to"))


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Sink rows of changes under the rule versions current at each change's time."""
    applies = ((changes["table_name"] == rules["source_table"]) & (changes["ts_ms"] >= rules["_from"])
               & (rules["_to"].isNull() | (changes["ts_ms"] < rules["_to"])))
    j = changes.join(F.broadcast(rules), applies)
    image = F.coalesce(F.col("after"), F.col("before"))
    wanted = F.transform(F.split(F.col("sink_columns"), ","), lambda s: F.trim(s))
    return j.select("source_table", "sink_table", F.md5(image[F.col("sink_row_key")]).alias("row_key"),
                    F.map_filter(F.col("after"), lambda k, v: F.array_contains(wanted, k)).alias("columns"),
                    "ts_ms", "msg_offset", (F.col("op") == "d").alias("_deleted"))


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    b = batch.withColumns({"db": F.col("source")["db"], "table_name": F.col("source")["table"]}) \
        .where(F.col("db") == "shop")
    new_rules = b.where(F.col("table_name") == RULE_TABLE).select(
        "msg_offset", "op", F.coalesce(F.col("after")["source_table"], F.col("before")["source_table"]).alias("rule_key"),
        "before", "after", "ts_ms")
    data = b.where(F.col("table_name") != RULE_TABLE).select("msg_offset", "op", "before", "after", "ts_ms", "table_name")
    rule_log = _log(spark, f"{out_dir}/rules", batch_id, new_rules)
    change_log = _log(spark, f"{out_dir}/changes", batch_id, data)
    rules = _rule_versions(rule_log)
    touched = [r.rule_key for r in new_rules.select("rule_key").distinct().collect() if r.rule_key]
    prev = latest_version(spark, f"{out_dir}/sinks", batch_id,
                          spark.createDataFrame([], SINK_SCHEMA).schema)
    if touched:
        # rule versions of these source tables changed: rebuild their sink rows from the change log
        prev = prev.where(~F.col("source_table").isin(*touched))
        rows = route(change_log.where(F.col("table_name").isin(*touched)), rules) \
            .unionByName(route(data.where(~F.col("table_name").isin(*touched)), rules))
    else:
        rows = route(data, rules)
    merged = since_reset(prev.unionByName(rows), table_resets(rule_log))
    win = merged.groupBy("sink_table", "row_key").agg(
        F.max_by(F.struct("source_table", "columns", "ts_ms", "msg_offset", "_deleted"),
                 F.struct("ts_ms", "msg_offset")).alias("w"))
    out = win.select("w.source_table", "sink_table", "row_key", "w.columns", "w.ts_ms", "w.msg_offset", "w._deleted")
    out.write.mode("overwrite").parquet(f"{out_dir}/sinks/v={batch_id}")


def final_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    table = latest_version(spark, f"{out_dir}/sinks")
    if table is None:
        return spark.createDataFrame([], "sink_table string, row_key string, columns map<string,string>")
    return live(table).select("sink_table", "row_key", "columns")


def sink_table_names(spark: SparkSession, out_dir: str) -> list[str]:
    """Sink tables that currently hold rows (created when their rule appeared)."""
    if not storage.exists(spark, f"{out_dir}/sinks"):
        return []
    return sorted(r.sink_table for r in final_tables(spark, out_dir).select("sink_table").distinct().collect())


def dimension_sync_stream(spark: SparkSession, base: str, work_dir: str, landings: int = 4) -> DataFrame:
    """Land the feed in delivery order, and after each landing restart the sync from its
    checkpoint; return the final sink tables."""
    source, out, ckpt = f"{work_dir}/source", f"{work_dir}/out", f"{work_dir}/checkpoint"
    for _ in land_feed(spark, base, source, landings):
        run_feed_stream(spark, source, ckpt, lambda df, bid: process_batch(df, bid, out))
    return final_tables(spark, out)


def dimension_sync_stream_from(spark, base):
    from quayside.session import scratch_dir
    return dimension_sync_stream(spark, base, scratch_dir(spark, "dimension_sync"))
