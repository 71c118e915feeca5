"""Writing result tables: whole-table replacement and day-partition overwrite."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])
DAY_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                 T.StructField("ds", T.DateType()),
                                 T.StructField("row_count", T.LongType())])


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` as a whole table at ``path``, replacing an earlier run's table.

    Returns the written row count, read back from the table (one small job).
    """
    df.write.mode("overwrite").format(fmt).save(path)
    spark = df.sparkSession
    written = spark.read.format(fmt).load(path)
    log.info("table %s schema: %s", path, written.schema.simpleString())
    return written.count()


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each DataFrame as a table under ``out_dir``; return name and row count."""
    counts = []
    for name, df in tables.items():
        counts.append((name, replace_table(df, f"{out_dir}/{name}")))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "ds") -> int:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite).

    An empty result writes nothing, so existing partitions stay untouched.
    Write errors propagate to the caller. Returns the number of rows written.
    """
    df = df.persist()
    try:
        n = df.count()
        if n > 0:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_col).parquet(path))
        return n
    finally:
        df.unpersist()


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, first, last,
                    partition_col: str = "ds") -> DataFrame:
    """Rows of the day partitions from ``first`` to ``last``; only their folders are read.

    A table without any partition has no rows.
    """
    from quayside.functions.time import lit_date
    from quayside.sources import storage
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(path)
            .where(F.col(partition_col).between(lit_date(first), lit_date(last))))


def write_together(tables: dict[str, DataFrame], write: Callable[[str, DataFrame], int], at_once: int = 4) -> dict[str, int]:
    """Write independent tables, a few at once so that small ones don't leave the cluster idle.

    Returns what ``write`` returned for each. The first error is raised; tables not yet begun are then left out.
    """
    with ThreadPoolExecutor(at_once) as pool:
        jobs = {name: pool.submit(write, name, df) for name, df in tables.items()}
        try:
            return {name: job.result() for name, job in jobs.items()}
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise


def run_day_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, day) -> DataFrame:
    """Write each day table (dynamic partition overwrite) and report its row count for the day."""
    from quayside.functions.time import parse_day
    counts = write_together(tables, lambda name, df: overwrite_partitions(df, f"{out_dir}/{name}"))
    return spark.createDataFrame([(name, parse_day(day), n) for name, n in counts.items()], DAY_COUNT_SCHEMA)
