"""Daily runs of the retail warehouse and the change-feed landing jobs.

Each run takes the run day D, computes its layer's tables for D, overwrites
only the partitions the data touches (dynamic partition overwrite), leaves a
table untouched when its result is empty, and lets write errors stop the run.
The returned frame lists every table with its row count for D.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import day_end_ms, lit_date
from quayside.operators.tables import run_day_tables
from quayside.plans import retail_dims as dims
from quayside.plans import retail_facts as facts
from quayside.plans import retail_reports as reports
from quayside.plans import retail_summaries as sums
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import HAS_STATE, Feed, any_row_key


def daily_dimension_tables(spark: SparkSession, feed: Feed, day) -> dict[str, DataFrame]:
    tables = {name: fn(feed, day) for name, fn in dims.DIMENSIONS.items()}
    tables["dim_date"] = dims.dim_date(spark, day).withColumn("ds", lit_date(day))
    return tables


def daily_fact_tables(feed: Feed, records: DataFrame, day) -> dict[str, DataFrame]:
    return {
        "fact_cart_add": facts.fact_cart_add(feed, day),
        "fact_order_detail": facts.fact_order_detail(feed, day),
        "fact_pay_success": facts.fact_pay_success(feed, day),
        "fact_cart_snapshot": facts.fact_cart_snapshot(feed, day),
        "fact_trade_flow": facts.fact_trade_flow(feed, day),
        "fact_coupon_used": facts.fact_coupon_used(feed, day),
        "fact_favor_add": facts.fact_favor_add(feed, day),
        "page_view_log": facts.page_view_log(records, day),
        "fact_user_register": facts.fact_user_register(feed, records, day),
        "fact_user_login": facts.fact_user_login(records, day),
    }


def daily_summary_tables(feed: Feed, records: DataFrame, day) -> dict[str, DataFrame]:
    return {
        "user_sku_order_1d": sums.user_sku_order_1d(feed, day),
        "user_order_1d": sums.user_order_1d(feed, day),
        "user_cart_add_1d": sums.user_cart_add_1d(feed, day),
        "user_payment_1d": sums.user_payment_1d(feed, day),
        "province_order_1d": sums.province_order_1d(feed, day),
        "user_coupon_used_1d": sums.user_coupon_used_1d(feed, day),
        "sku_favor_add_1d": sums.sku_favor_add_1d(feed, day),
        "session_page_view_1d": sums.session_page_view_1d(records, day),
        "visitor_page_view_1d": sums.visitor_page_view_1d(records, day),
        "user_sku_order_nd": sums.user_sku_order_nd(feed, day),
        "user_login_td": sums.user_login_td(records, day),
    }


def daily_report_tables(feed: Feed, records: DataFrame, day) -> dict[str, DataFrame]:
    """The thirteen reports, in the order they are written."""
    return {
        "traffic_stats_by_channel": reports.traffic_stats_by_channel(records, day),
        "page_path": reports.page_path(records, day),
        "user_change": reports.user_change(records, day),
        "user_stats": reports.user_stats(records, day),
        "user_action_funnel": reports.user_action_funnel(feed, records, day),
        "consecutive_order_users": reports.consecutive_order_users(feed, day),
        "repeat_purchase_by_brand": reports.repeat_purchase_by_brand(feed, day),
        "order_stats_by_brand": reports.order_stats_by_brand(feed, day),
        "order_stats_by_category": reports.order_stats_by_category(feed, day),
        "cart_top_skus_by_category": reports.cart_top_skus_by_category(feed, day),
        "favor_top_skus_by_brand": reports.favor_top_skus_by_brand(feed, day),
        "order_to_pay_interval": reports.order_to_pay_interval(feed, day),
        "coupon_stats": reports.coupon_stats(feed, day),
    }


def _partition_col(df: DataFrame) -> DataFrame:
    """Reports carry ``dt``; the warehouse partitions every table by ``ds``."""
    return df if "ds" in df.columns else df.withColumn("ds", F.col("dt"))


def run_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, day) -> DataFrame:
    return run_day_tables(spark, {k: _partition_col(v) for k, v in tables.items()}, out_dir, day)


def _run_pinned(spark: SparkSession, base: str, out_dir: str, day, build) -> DataFrame:
    """Run one layer with the day's table states computed once and shared by its tables."""
    feed = feed_of(spark, base)
    feed.pin(day)
    try:
        return run_tables(spark, build(feed), out_dir, day)
    finally:
        feed.unpin()


def retail_daily_dimensions(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    return _run_pinned(spark, base, out_dir, day, lambda feed: daily_dimension_tables(spark, feed, day))


def retail_daily_facts(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    records = log_records(spark, base)
    return _run_pinned(spark, base, out_dir, day, lambda feed: daily_fact_tables(feed, records, day))


def retail_daily_summaries(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    records = log_records(spark, base)
    return _run_pinned(spark, base, out_dir, day, lambda feed: daily_summary_tables(feed, records, day))


def retail_daily_reports(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    records = log_records(spark, base)
    return _run_pinned(spark, base, out_dir, day, lambda feed: daily_report_tables(feed, records, day))


# -- change-feed landing -------------------------------------------------------

def cdc_daily_landing(feed: Feed, day) -> DataFrame:
    """Every source table's state at the end of D, one row per source row.

    One aggregation over the whole feed grouped by (db, table, row key): a
    repeated delivery has the same time and image, so it cannot change the
    winner; changes timed after D are excluded before grouping. A change without
    an image or without a key tells nothing about a row.
    """
    f = feed.all.where(HAS_STATE).where(F.col("ts_ms") < F.lit(day_end_ms(day)))
    win = (f.withColumn("row_key", any_row_key()).where("row_key is not null").groupBy("db", "table_name", "row_key")
           .agg(F.max_by(F.struct("op", "after", "ts_ms"), F.struct("ts_ms", "msg_offset")).alias("w")))
    return win.where(F.col("w.op") != "d").select(
        "db", "table_name", "row_key", F.col("w.after").alias("image"), F.col("w.ts_ms").alias("last_ts_ms"),
        lit_date(day).alias("ds"))


def land_day(spark: SparkSession, base: str, out_dir: str, day=DEFAULT_RUN_DAY) -> int:
    """Write day D's partition of every source table under ``out_dir``.

    Partitioned by ``db``, ``table_name`` and ``ds``; a rerun of D overwrites
    only D's partitions, and an empty result writes nothing.
    """
    df = cdc_daily_landing(feed_of(spark, base), day)
    df = df.persist()
    try:
        n = df.count()
        if n:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("db", "table_name", "ds").parquet(out_dir))
        return n
    finally:
        df.unpersist()


def cdc_audit_log(feed: Feed) -> DataFrame:
    """Flat audit log: one row per distinct change, keyed by ``row_key_ts_ms``.

    Map images become JSON objects with keys in ascending order. When two
    different messages share an id, the one with the later offset wins.
    """
    f = feed.all
    keys = any_row_key()

    def sorted_json(m):
        return F.when(F.col(m).isNotNull(), F.to_json(F.map_from_entries(F.array_sort(F.map_entries(F.col(m))))))

    rows = f.select(F.concat(keys, F.lit("_"), F.col("ts_ms").cast("string")).alias("id"), "op", "db", "table_name",
                    sorted_json("before").alias("before_json"), sorted_json("after").alias("after_json"),
                    "ts_ms", "msg_offset")
    win = rows.groupBy("id").agg(F.max_by(F.struct("op", "db", "table_name", "before_json", "after_json", "ts_ms"),
                                          "msg_offset").alias("w"))
    return win.select("id", "w.op", "w.db", "w.table_name", "w.before_json", "w.after_json", "w.ts_ms")


def upsert_audit_log(spark: SparkSession, base: str, table_dir: str) -> DataFrame:
    """Merge the audit rows into a keyed Parquet table (last offset per id wins).

    The merged table is written to a new version folder and then read back;
    the caller switches readers to the returned path.
    """
    import uuid

    from quayside.sources import storage
    new = cdc_audit_log(feed_of(spark, base)).withColumn("_offset_rank", F.lit(1))
    versions = [p for p in storage.child_names(spark, table_dir) if p.startswith("v=")]
    if versions:
        old = spark.read.parquet(f"{table_dir}/{sorted(versions)[-1]}").withColumn("_offset_rank", F.lit(0))
        merged = old.unionByName(new).groupBy("id").agg(
            F.max_by(F.struct("op", "db", "table_name", "before_json", "after_json", "ts_ms"), "_offset_rank").alias("w")) \
            .select("id", "w.*")
    else:
        merged = new.drop("_offset_rank")
    target = f"{table_dir}/v={len(versions):06d}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(target)
    return spark.read.parquet(target)


# -- entry points taking (spark, base) ----------------------------------------

def _scratch(spark, name):
    from quayside.session import scratch_dir
    return scratch_dir(spark, name)


def retail_daily_dimensions_from(spark, base, day=DEFAULT_RUN_DAY):
    return retail_daily_dimensions(spark, base, _scratch(spark, "retail_dims"), day)


def retail_daily_facts_from(spark, base, day=DEFAULT_RUN_DAY):
    return retail_daily_facts(spark, base, _scratch(spark, "retail_facts"), day)


def retail_daily_summaries_from(spark, base, day=DEFAULT_RUN_DAY):
    return retail_daily_summaries(spark, base, _scratch(spark, "retail_summaries"), day)


def retail_daily_reports_from(spark, base, day=DEFAULT_RUN_DAY):
    return retail_daily_reports(spark, base, _scratch(spark, "retail_reports"), day)


def cdc_daily_landing_from(spark, base, day=DEFAULT_RUN_DAY):
    return cdc_daily_landing(feed_of(spark, base), day)


def cdc_audit_log_from(spark, base):
    return cdc_audit_log(feed_of(spark, base))
