"""Behaviour-log lines of the shop app.

Each line is one JSON record: ``common`` device fields, then a ``start`` or a
``page`` object, optional ``err``, ``displays`` and ``actions`` arrays, and
``ts`` in epoch ms. Lines that are not JSON objects (truncated, junk, empty)
are dirty. The schema below is declared once; ``from_json`` parses it on the
JVM side and keeps well-typed fields even when another field has a bad type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.time import biz_day_of_ms, lit_date
from quayside.sources.tables import read_table

S, L = T.StringType(), T.LongType()

COMMON = T.StructType([T.StructField(n, S) for n in ("ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc")])
PAGE = T.StructType([T.StructField("during_time", L), T.StructField("item", S), T.StructField("item_type", S),
                     T.StructField("last_page_id", S), T.StructField("page_id", S)])
START = T.StructType([T.StructField("entry", S), T.StructField("loading_time", L), T.StructField("open_ad_id", L),
                      T.StructField("open_ad_ms", L), T.StructField("open_ad_skip_ms", L)])
ERR = T.StructType([T.StructField("error_code", L), T.StructField("msg", S)])
DISPLAY = T.StructType([T.StructField("display_type", S), T.StructField("item", S), T.StructField("item_type", S),
                        T.StructField("order", L), T.StructField("pos_id", L)])
ACTION = T.StructType([T.StructField("action_id", S), T.StructField("item", S), T.StructField("item_type", S),
                       T.StructField("ts", L)])
LOG_RECORD = T.StructType([
    T.StructField("common", COMMON), T.StructField("page", PAGE), T.StructField("start", START),
    T.StructField("err", ERR), T.StructField("displays", T.ArrayType(DISPLAY)),
    T.StructField("actions", T.ArrayType(ACTION)), T.StructField("ts", L),
])


def is_json_object(line: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.coalesce(F.json_object_keys(line).isNotNull(), F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-null lines with ``is_dirty`` and the parsed record ``rec`` (null when dirty)."""
    ok = is_json_object(F.col("line"))
    return (lines.where(F.col("line").isNotNull())
            .withColumn("is_dirty", ~ok)
            .withColumn("rec", F.when(ok, F.from_json("line", LOG_RECORD))))


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_log_lines")


def log_records(spark: SparkSession, base: str, distinct_lines: bool = True) -> DataFrame:
    """Parsed records (JSON objects only) with ``day`` = business day of ``ts``.

    ``distinct_lines`` counts identical lines once (the batch warehouse's rule);
    the arrival time kept for a repeated line is its first.
    """
    lines = log_lines(spark, base)
    if distinct_lines:
        lines = lines.where(F.col("line").isNotNull()).groupBy("line").agg(F.min("recv_ms").alias("recv_ms"))
    recs = parse_lines(lines).where(~F.col("is_dirty"))
    return recs.select("recv_ms", "line", "rec.*").withColumn("day", biz_day_of_ms(F.col("ts")))


def page_records_by_day(records: DataFrame, last_day, folder: str) -> DataFrame:
    """Records with a page object from 1970 to ``last_day``, parsed and written under ``folder`` once, apart by day."""
    pages = records.select("common", "page", "ts", "day").where(
        F.col("page").isNotNull() & F.col("day").between(lit_date("1970-01-01"), lit_date(last_day)))
    pages.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(folder)
    return records.sparkSession.read.schema(pages.schema).parquet(folder)


def page_records(records: DataFrame) -> DataFrame:
    """Records that carry a page object, flattened to warehouse column names."""
    return records.where(F.col("page").isNotNull()).select(
        F.col("common.sid").alias("session_id"), F.col("common.mid").alias("mid_id"),
        F.col("common.ba").alias("brand"), F.col("common.md").alias("model"),
        F.col("common.os").alias("operate_system"), F.col("common.vc").alias("version_code"),
        F.col("common.ch").alias("channel"), F.col("common.ar").alias("province_id"),
        F.col("common.uid").alias("user_id"), F.col("page.page_id").alias("page_id"),
        F.col("page.last_page_id").alias("last_page_id"), F.col("page.item").alias("page_item"),
        F.col("page.item_type").alias("page_item_type"), F.col("page.during_time").alias("during_time"),
        F.timestamp_millis(F.col("ts")).alias("view_time"), F.col("ts"), F.col("day"))
