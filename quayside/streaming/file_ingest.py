"""Exactly-once pickup of newly landed JSON-lines log files.

A file stream source records every file it has read in its checkpoint, and
the Parquet file sink commits each batch to its own log; together a run reads
only files no earlier run has read, and a restarted run neither loses nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("recv_ms", T.LongType()), T.StructField("line", T.StringType())])


def ingest_new_files(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str) -> None:
    """One run: pick up every file landed since the previous run, then stop."""
    q = (spark.readStream.schema(LINE_SCHEMA).json(landing_dir)
         .writeStream.format("parquet").option("path", sink_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def log_file_ingest(spark: SparkSession, base: str, work_dir: str, landings: int = 4) -> DataFrame:
    """Land the log lines as JSON-lines files in several drops by arrival time, with
    a run after each drop and a restart between them; return the ingested lines."""
    from quayside.sources.tables import read_table
    from quayside.streaming.landing import landings as landed
    lines = read_table(spark, base, "app_log_lines").select("recv_ms", "line")
    landing, sink, ckpt = f"{work_dir}/landing", f"{work_dir}/sink", f"{work_dir}/checkpoint"
    for _ in landed(lines, "recv_ms", landings, landing, fmt="json"):
        ingest_new_files(spark, landing, sink, ckpt)
    # a final run with nothing new reads nothing again
    ingest_new_files(spark, landing, sink, ckpt)
    return spark.read.parquet(sink)


def log_file_ingest_from(spark, base):
    from quayside.session import scratch_dir
    return log_file_ingest(spark, base, scratch_dir(spark, "log_ingest"))
