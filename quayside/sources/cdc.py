"""Change feeds of the shop and carrier databases.

Both feeds (``db_changes`` and ``ref_rows``) carry change-data-capture
envelopes: ``msg_offset, op, before, after, source, ts_ms``. Read together they
form one feed. The functions here turn the feed into table states:

* the *state of a source table at instant T* is, per row key, the image of the
  change with the greatest ``(ts_ms, msg_offset)`` among changes with
  ``ts_ms <= T``; the row is absent when that change is a delete;
* *day D's partition* is the state at the end of D in the business zone.

The state is computed with one hash aggregation per table (``max_by`` over a
struct), which Spark runs as a partial plus final aggregate, so no key ever
has to be sorted or gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.time import day_end_ms

# Declared envelope of one change message.
ENVELOPE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", T.MapType(T.StringType(), T.StringType())),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    T.StructField("source", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts_ms", T.LongType()),
])

FEED_TABLES = ("db_changes", "ref_rows")

# Row-key columns of source tables whose key is not ``id``.
KEY_COLUMNS = {
    ("shop", "base_dic"): ("dic_code",),
    ("shop", "table_process_dim"): ("source_table",),
    ("shop", "table_process_dwd"): ("source_table", "sink_table"),
}

# Columns of each source table's row image (all values are text or null).
TABLE_COLUMNS = {
    ("shop", "activity_info"): "id activity_name activity_type activity_desc start_time end_time create_time",
    ("shop", "activity_rule"): "id activity_id activity_type condition_amount condition_num benefit_amount benefit_discount benefit_level create_time",
    ("shop", "activity_sku"): "id activity_id sku_id create_time",
    ("shop", "base_category1"): "id name",
    ("shop", "base_category2"): "id name category1_id",
    ("shop", "base_category3"): "id name category2_id",
    ("shop", "base_dic"): "dic_code dic_name parent_code create_time operate_time",
    ("shop", "base_province"): "id name region_id area_code iso_code iso_3166_2",
    ("shop", "base_region"): "id region_name",
    ("shop", "base_trademark"): "id tm_name logo_url",
    ("shop", "cart_info"): "id user_id sku_id cart_price sku_num img_url sku_name is_checked create_time operate_time is_ordered order_time",
    ("shop", "category_compare_dic"): "id category_name search_category",
    ("shop", "comment_info"): "id user_id nick_name head_img sku_id spu_id order_id appraise comment_txt create_time operate_time",
    ("shop", "coupon_info"): "id coupon_name coupon_type condition_amount condition_num activity_id benefit_amount benefit_discount create_time range_type limit_num taken_count start_time end_time operate_time expire_time",
    ("shop", "coupon_use"): "id coupon_id user_id order_id coupon_status get_time using_time used_time expire_time",
    ("shop", "favor_info"): "id user_id sku_id spu_id is_cancel create_time operate_time",
    ("shop", "order_detail"): "id order_id sku_id sku_name img_url order_price sku_num create_time split_total_amount split_activity_amount split_coupon_amount",
    ("shop", "order_detail_activity"): "id order_id order_detail_id activity_id activity_rule_id sku_id create_time",
    ("shop", "order_detail_coupon"): "id order_id order_detail_id coupon_id coupon_use_id sku_id create_time",
    ("shop", "order_info"): "id user_id province_id order_status consignee consignee_tel trade_body original_total_amount activity_reduce_amount coupon_reduce_amount total_amount create_time operate_time expire_time payment_way",
    ("shop", "order_refund_info"): "id user_id order_id sku_id refund_type refund_num refund_amount refund_reason_type refund_reason_txt refund_status create_time",
    ("shop", "order_status_log"): "id order_id order_status operate_time",
    ("shop", "payment_info"): "id out_trade_no order_id user_id payment_type trade_no total_amount subject payment_status create_time callback_time",
    ("shop", "promotion_pos"): "id pos_location pos_type promotion_type create_time operate_time",
    ("shop", "promotion_refer"): "id refer_name create_time operate_time",
    ("shop", "refund_payment"): "id out_trade_no order_id sku_id payment_type total_amount refund_status create_time callback_time",
    ("shop", "sensitive_words"): "id word level",
    ("shop", "sku_attr_value"): "id attr_id value_id sku_id attr_name value_name",
    ("shop", "sku_info"): "id spu_id price sku_name sku_desc weight tm_id category3_id is_sale create_time",
    ("shop", "sku_sale_attr_value"): "id sku_id spu_id sale_attr_value_id sale_attr_id sale_attr_name sale_attr_value_name",
    ("shop", "spu_info"): "id spu_name category3_id tm_id",
    ("shop", "table_process_dim"): "source_table sink_table sink_family sink_columns sink_row_key",
    ("shop", "table_process_dwd"): "source_table sink_table sink_columns",
    ("shop", "user_info"): "id login_name nick_name name phone_num email user_level birthday gender create_time operate_time",
    ("shop", "user_info_sup_msg"): "id uid height unit_height weight unit_weight create_ts",
    ("tms", "base_complex"): "id complex_name province_id city_id district_id district_name is_deleted",
    ("tms", "base_dic"): "id parent_id name dict_code is_deleted",
    ("tms", "base_organ"): "id org_name org_level region_id org_parent_id is_deleted",
    ("tms", "base_region_info"): "id parent_id name dict_code short_name is_deleted",
    ("tms", "express_courier"): "id emp_id org_id working_phone express_type is_deleted",
    ("tms", "express_courier_complex"): "id courier_emp_id complex_id is_deleted",
    ("tms", "line_base_info"): "id name line_no line_level org_id transport_line_type_id start_org_id start_org_name end_org_id end_org_name pair_line_id distance cost estimated_time is_deleted",
    ("tms", "line_base_shift"): "id shift_name line_id start_time driver1_emp_id driver2_emp_id truck_id pair_shift_id is_deleted",
    ("tms", "order_cargo"): "id order_id cargo_type volume_length volume_width volume_height weight create_time update_time is_deleted",
    ("tms", "order_info"): "id order_no status collect_type user_id receiver_complex_id receiver_province_id receiver_city_id receiver_district_id receiver_name sender_complex_id sender_province_id sender_city_id sender_district_id sender_name payment_type cargo_num amount estimate_arrive_time distance create_time update_time is_deleted",
    ("tms", "order_org_bound"): "id order_id org_id status inbound_time inbound_emp_id sort_time sorter_emp_id outbound_time outbound_emp_id create_time update_time is_deleted",
    ("tms", "transport_task"): "id shift_id line_id start_org_id start_org_name end_org_id end_org_name status order_num driver1_emp_id driver1_name driver2_emp_id driver2_name truck_id truck_no actual_start_time actual_end_time actual_distance create_time update_time is_deleted",
    ("tms", "truck_driver"): "id emp_id org_id team_id license_type init_license_date expire_date license_no is_enabled is_deleted",
    ("tms", "truck_info"): "id team_id truck_no truck_model_id device_gps_id engine_no license_registration_date license_last_check_date license_expire_date is_enabled is_deleted",
    ("tms", "truck_model"): "id model_name model_type model_no brand truck_weight load_weight total_weight eev boxcar_len boxcar_wd boxcar_hg max_speed oil_vol is_deleted",
    ("tms", "truck_team"): "id name team_no org_id manager_emp_id is_deleted",
    ("tms", "user_address"): "id user_id phone province_id city_id district_id complex_id address is_default create_time update_time is_deleted",
    ("tms", "user_info"): "id login_name nick_name passwd real_name phone_num email user_level birthday gender create_time update_time is_deleted",
}


def key_columns(db: str, table: str) -> tuple[str, ...]:
    return KEY_COLUMNS.get((db, table), ("id",))


def columns_of(db: str, table: str) -> list[str]:
    return TABLE_COLUMNS[(db, table)].split()


def row_key(db: str, table: str, image: Column | None = None) -> Column:
    """Row key text: the key columns' values joined by ``_``.

    For deletes the after image is null, so the key is read from the before
    image.
    """
    parts = []
    for k in key_columns(db, table):
        if image is not None:
            parts.append(image[k])
        else:
            parts.append(F.coalesce(F.col("after")[k], F.col("before")[k]))
    return parts[0] if len(parts) == 1 else F.concat_ws("_", *parts)


def any_row_key() -> Column:
    """Row key of a change of any table (the table is read from the envelope)."""
    def k(c):
        return F.coalesce(F.col("after")[c], F.col("before")[c])
    shop = F.col("db") == "shop"
    t = F.col("table_name")
    return (F.when(shop & (t == "base_dic"), k("dic_code"))
            .when(shop & (t == "table_process_dim"), k("source_table"))
            .when(shop & (t == "table_process_dwd"), F.concat_ws("_", k("source_table"), k("sink_table")))
            .otherwise(k("id")))


# A change without an after image says nothing about its row, unless it deletes it.
HAS_STATE = "op = 'd' or after is not null"


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    """Both change feeds as one DataFrame with ``db`` and ``table_name`` lifted."""
    frames = [spark.read.schema(ENVELOPE).parquet(f"{base}/{name}.parquet") for name in FEED_TABLES]
    feed = reduce(DataFrame.unionByName, frames)
    return feed.withColumns({"db": F.col("source")["db"], "table_name": F.col("source")["table"]})


class Feed:
    """Accessor for the table states and changes of one change feed.

    ``base`` is the folder holding ``db_changes`` and ``ref_rows``.
    """

    def __init__(self, spark: SparkSession, base: str, feed: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self.all = feed if feed is not None else read_feed(spark, base)
        self._pinned: dict[int, DataFrame] = {}

    def by_table(self, db: str, folder: str) -> Feed:
        """The feed of one database, its changes written under ``folder`` in one pass, apart by source table.

        The table's name stands in a map, so each read of one table goes through
        every change; a read of the returned feed opens the files of its table only.
        """
        changes = self.all.where(F.col("db") == db).hint("rebalance", F.col("table_name"))
        changes.write.partitionBy("table_name").parquet(folder)
        schema = T.StructType([*ENVELOPE, T.StructField("db", T.StringType()), T.StructField("table_name", T.StringType())])
        return Feed(self.spark, self.base, self.spark.read.schema(schema).parquet(folder))

    # -- shared day states for jobs that read many tables of one day ---------
    def pin(self, day) -> None:
        """Compute the state of every table at the end of ``day`` in one aggregation
        and keep it (memory, spilling to disk) until ``unpin``; ``state`` and
        ``table`` for that day then read it instead of aggregating the feed per table.
        Rows are kept in order of their table, so that reading one skips the others' blocks."""
        from pyspark import StorageLevel
        until = day_end_ms(day)
        if until in self._pinned:
            return
        win = (self.all.where(HAS_STATE).where(F.col("ts_ms") < F.lit(until)).withColumn("row_key", any_row_key())
               .groupBy("db", "table_name", "row_key")
               .agg(F.max_by(F.struct("op", "after", "ts_ms"), F.struct("ts_ms", "msg_offset")).alias("w")))
        snap = win.where(F.col("w.op") != "d").select(
            "db", "table_name", "row_key", F.col("w.after").alias("image"), F.col("w.ts_ms").alias("last_ts_ms"),
            F.col("w.op").alias("last_op"))
        self._pinned[until] = snap.sortWithinPartitions("db", "table_name").persist(StorageLevel.MEMORY_AND_DISK)

    def unpin(self) -> None:
        for snap in self._pinned.values():
            snap.unpersist()
        self._pinned.clear()

    # -- raw changes -------------------------------------------------------
    def changes(self, db: str, table: str, distinct: bool = True) -> DataFrame:
        """Changes of one source table, with ``row_key``.

        ``distinct`` drops repeated deliveries (same op, images, source and
        time; only ``msg_offset`` differs), keeping the first offset.
        """
        df = self.all.where((F.col("db") == db) & (F.col("table_name") == table))
        df = df.withColumn("row_key", row_key(db, table))
        if distinct:
            df = (df.groupBy("op", F.to_json("before").alias("_b"), F.to_json("after").alias("_a"),
                             F.to_json("source").alias("_s"), "ts_ms")
                  .agg(F.min_by(F.struct("msg_offset", "before", "after", "source", "db", "table_name",
                                         "row_key"), F.col("msg_offset")).alias("m"))
                  .select("m.msg_offset", "op", "m.before", "m.after", "m.source", "ts_ms", "m.db",
                          "m.table_name", "m.row_key"))
        return df

    def image_columns(self, df: DataFrame, db: str, table: str, image: str = "after",
                      prefix: str = "") -> DataFrame:
        cols = [F.col(image)[c].alias(prefix + c) for c in columns_of(db, table)]
        keep = [c for c in df.columns if c not in (image,)]
        return df.select(*[F.col(c) for c in keep], *cols)

    # -- states ------------------------------------------------------------
    def state(self, db: str, table: str, day=None, until_ms: int | None = None) -> DataFrame:
        """Per row key, the winning change up to the end of ``day`` (or ``until_ms``).

        Returns ``row_key, image, last_ts_ms, last_op`` for keys whose last
        change is not a delete.
        """
        if until_ms is None and day is not None:
            until_ms = day_end_ms(day)
        if until_ms in self._pinned:
            return self._pinned[until_ms].where((F.col("db") == db) & (F.col("table_name") == table)) \
                .select("row_key", "image", "last_ts_ms", "last_op")
        df = self.all.where(HAS_STATE).where((F.col("db") == db) & (F.col("table_name") == table))
        if until_ms is not None:
            df = df.where(F.col("ts_ms") < F.lit(until_ms))
        win = (df.withColumn("row_key", row_key(db, table))
               .groupBy("row_key")
               .agg(F.max_by(F.struct("op", "after", "ts_ms"),
                             F.struct("ts_ms", "msg_offset")).alias("w")))
        return (win.where(F.col("w.op") != "d")
                .select("row_key", F.col("w.after").alias("image"), F.col("w.ts_ms").alias("last_ts_ms"),
                        F.col("w.op").alias("last_op")))

    def table(self, db: str, table: str, day=None, until_ms: int | None = None,
              live_only: bool = False) -> DataFrame:
        """Day-D partition of a source table with one text column per image column.

        ``live_only`` keeps carrier rows with ``is_deleted = '0'``.
        """
        st = self.state(db, table, day, until_ms)
        out = st.select(*[F.col("image")[c].alias(c) for c in columns_of(db, table)],
                        F.col("last_ts_ms").alias("_ts_ms"))
        if live_only:
            out = out.where(F.col("is_deleted") == "0")
        return out

    def day_versions(self, db: str, table: str, until_day=None) -> DataFrame:
        """Row versions that were a day-end state, with their validity in days.

        Each non-delete change is the state at the end of every day from the
        day of its ``ts_ms`` (UTC+8) up to the day before the next change's
        day; a change superseded on its own day is never a day-end state. The
        result has the image columns plus ``row_key``, ``_ts_ms``,
        ``start_day`` and ``end_day`` (``9999-12-31`` while current). Changes
        after ``until_day`` are ignored. One window per row key, ordered by
        ``(ts_ms, msg_offset)``; keys are row ids, so no group is large.
        """
        from pyspark.sql import Window

        from quayside.functions.time import OPEN_END, biz_day_of_ms
        df = self.all.where(HAS_STATE).where((F.col("db") == db) & (F.col("table_name") == table))
        if until_day is not None:
            df = df.where(F.col("ts_ms") < F.lit(day_end_ms(until_day)))
        df = df.withColumn("row_key", row_key(db, table))
        w = Window.partitionBy("row_key").orderBy("ts_ms", "msg_offset")
        df = (df.withColumn("start_day", biz_day_of_ms(F.col("ts_ms")))
              .withColumn("_next_day", F.lead(biz_day_of_ms(F.col("ts_ms"))).over(w)))
        df = df.where((F.col("op") != "d") & (F.col("_next_day").isNull() | (F.col("_next_day") > F.col("start_day"))))
        end = F.coalesce(F.date_sub(F.col("_next_day"), 1), F.lit(OPEN_END).cast("date"))
        return df.select("row_key", *[F.col("after")[c].alias(c) for c in columns_of(db, table)],
                         F.col("ts_ms").alias("_ts_ms"), "start_day", end.alias("end_day"))

    def versions_between(self, db: str, table: str, first_day, last_day) -> DataFrame:
        """The ``day_versions`` that were the state at the end of a day from ``first_day`` to ``last_day``.

        Those of a single pinned day are the rows of its state, valid from their last change on.
        """
        from quayside.functions.time import OPEN_END, biz_day_of_ms, lit_date, parse_day
        if parse_day(first_day) != parse_day(last_day) or day_end_ms(last_day) not in self._pinned:
            return self.day_versions(db, table, last_day).where(F.col("end_day") >= lit_date(first_day))
        return self.state(db, table, last_day).select(
            "row_key", *[F.col("image")[c].alias(c) for c in columns_of(db, table)], F.col("last_ts_ms").alias("_ts_ms"),
            biz_day_of_ms(F.col("last_ts_ms")).alias("start_day"), F.lit(OPEN_END).cast("date").alias("end_day"))

    def instant_versions(self, db: str, table: str) -> DataFrame:
        """Every live version of a table with the instants it was current.

        A version is current from its ``ts_ms`` (``valid_from``) until the next
        change of its key (``valid_to``, exclusive; null while current). Join on
        key and ``valid_from <= t < valid_to`` to read the table as of instant
        ``t`` (a lookup join to the dimension's value at that time).
        """
        from pyspark.sql import Window
        df = self.all.where(HAS_STATE).where((F.col("db") == db) & (F.col("table_name") == table)) \
            .withColumn("row_key", row_key(db, table))
        w = Window.partitionBy("row_key").orderBy("ts_ms", "msg_offset")
        df = df.withColumn("valid_to", F.lead("ts_ms").over(w))
        df = df.where((F.col("op") != "d") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ts_ms"))))
        return df.select("row_key", *[F.col("after")[c].alias(c) for c in columns_of(db, table)],
                         F.col("ts_ms").alias("valid_from"), "valid_to")

    def event_rows(self, db: str, table: str, event_day: Column, first_day, last_day) -> DataFrame:
        """Rows "of day d" for every d in ``first_day .. last_day`` at once.

        Day d's rows are the keys in d's partition whose event time (the
        ``event_day`` expression over image columns) falls on d. A key is in d's
        partition with the version current at the end of d, so the rows are
        the versions whose validity covers their own event day. ``ds`` is
        that day.
        """
        from quayside.functions.time import parse_day
        v = self.versions_between(db, table, first_day, last_day).withColumn("ds", event_day)
        return v.where((F.col("ds") >= F.col("start_day")) & (F.col("ds") <= F.col("end_day"))
                       & F.col("ds").between(F.lit(parse_day(first_day)), F.lit(parse_day(last_day))))

    def shop(self, table: str, day=None, **kw) -> DataFrame:
        return self.table("shop", table, day, **kw)

    def tms(self, table: str, day=None, live_only: bool = True, **kw) -> DataFrame:
        return self.table("tms", table, day, live_only=live_only, **kw)

    def dictionary(self, day, parent_code: str | None = None) -> DataFrame:
        """Shop ``base_dic`` codes and names (optionally one parent's)."""
        dic = self.shop("base_dic", day).select("dic_code", "dic_name", "parent_code")
        if parent_code is not None:
            dic = dic.where(F.col("parent_code") == parent_code)
        return dic
