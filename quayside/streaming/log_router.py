"""Streaming behaviour-log router.

Reads log lines as a stream, writes lines that are not JSON objects to a dirty
output, repairs each device's new-visitor flag from keyed state, and routes
records to the err, start, display, action and page outputs.

Every micro-batch is processed in ``foreachBatch`` and is idempotent on its
batch id: route outputs are written to ``route=<r>/batch=<id>`` with
overwrite, and the repair state (first-visit day per device) is a versioned
table, ``state/v=<id>`` derived from the previous version. A batch replayed
after a failure therefore rewrites the same files, and a restart from the
checkpoint continues without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.time import biz_day_of_ms
from quayside.plans.behaviour_logs import ROUTES, routed
from quayside.sources import storage
from quayside.sources.app_logs import parse_lines

LINE_SCHEMA = T.StructType([T.StructField("recv_ms", T.LongType()), T.StructField("line", T.StringType())])
STATE_SCHEMA = "mid string, first_day date"


def _latest_state(spark: SparkSession, state_dir: str, before_batch: int) -> DataFrame:
    versions = sorted(int(p[2:]) for p in storage.child_names(spark, state_dir) if p.startswith("v="))
    earlier = [v for v in versions if v < before_batch]
    if not earlier:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.parquet(f"{state_dir}/v={earlier[-1]}")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    parsed = parse_lines(batch.withColumn("_arrival", F.monotonically_increasing_id()))
    parsed.where("is_dirty").select("recv_ms", "line").write.mode("overwrite") \
        .parquet(f"{out_dir}/route=dirty/batch={batch_id}")
    events = parsed.where(~F.col("is_dirty")).select("recv_ms", "_arrival", "line", "rec.*") \
        .withColumn("day", biz_day_of_ms(F.col("ts")))
    state_dir = f"{out_dir}/state"
    known = _latest_state(spark, state_dir, batch_id)
    # new devices take their first-visit day from their first record in this batch
    fresh = (events.where(F.col("common.mid").isNotNull())
             .groupBy(F.col("common.mid").alias("mid"))
             .agg(F.min_by(F.struct(F.col("common.is_new").alias("is_new"), "day"),
                           F.struct("ts", "recv_ms", "line")).alias("f"))
             .join(known, "mid", "left_anti")
             .select("mid", F.when(F.col("f.is_new") == "1", F.col("f.day"))
                     .otherwise(F.date_sub(F.col("f.day"), 1)).alias("first_day")))
    state = known.unionByName(fresh)
    state.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")
    state = spark.read.parquet(f"{state_dir}/v={batch_id}")
    # One write for all routes, so that lines are parsed and repaired once; it replaces this batch's folders only.
    (routed(events, state).select("payload", "route", F.lit(batch_id).alias("batch")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("route", "batch").parquet(out_dir))


def start_router(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str):
    """Start the router over the new files in ``source_dir``; processes them as one batch, then stops."""
    stream = spark.readStream.schema(LINE_SCHEMA).parquet(source_dir).where(F.col("line").isNotNull())
    return (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def route_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written per route over all batches."""
    rows = []
    for route in ("dirty", *ROUTES):
        path = f"{out_dir}/route={route}"
        n = spark.read.parquet(path).count() if storage.exists(spark, path) else 0
        rows.append((route, n))
    return spark.createDataFrame(rows, "route string, row_count bigint")


def log_stream_router(spark: SparkSession, base: str, work_dir: str, landings: int = 4) -> DataFrame:
    """Land the lines in recv_ms order, and after each landing restart the router from its
    checkpoint; return rows per route."""
    from quayside.sources.tables import read_table
    from quayside.streaming.landing import landings as landed
    lines = read_table(spark, base, "app_log_lines").select("recv_ms", "line")
    source, out, ckpt = f"{work_dir}/source", f"{work_dir}/out", f"{work_dir}/checkpoint"
    for _ in landed(lines, "recv_ms", landings, source):
        start_router(spark, source, out, ckpt).awaitTermination()
    return route_counts(spark, out)


def log_stream_router_from(spark, base):
    from quayside.session import scratch_dir
    return log_stream_router(spark, base, scratch_dir(spark, "log_router"))
