"""Real-time facts from the change feed, in their batch form.

The streaming jobs read the feed in ``msg_offset`` order and keep keyed state;
the functions here compute the final result of such a run over the whole feed
(what the keyed output table holds at the end). Stream joins are equi-joins on
the business key plus an event-time bound, which Spark plans as a sort-merge
(or broadcast) join with a range filter; lookups to code tables read the
version current at the change's time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import as_long, as_money, biz_day_of_ms, biz_day_text, ms_to_ts
from quayside.operators.arrival import on_time_windows, window_columns, with_windows
from quayside.operators.word_search import words_in_texts
from quayside.plans.common import DEFAULT_RUN_DAY, FEED_SQL, feed_of
from quayside.session import checkpoint_root
from quayside.sources.cdc import Feed, columns_of

MINUTE = 60_000


def _img(df: DataFrame, db: str, table: str, image: str = "after", prefix: str = "") -> list[Column]:
    return [F.col(image)[c].alias(prefix + c) for c in columns_of(db, table)]


def _dic_at(feed: Feed, code: Column, at: Column, name: str, df: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the shop dictionary name of ``code`` as current at instant ``at``."""
    dic = feed.instant_versions("shop", "base_dic").select(
        F.col("dic_code").alias(f"_{name}_code"), F.col("dic_name").alias(name),
        F.col("valid_from").alias(f"_{name}_from"), F.col("valid_to").alias(f"_{name}_to"))
    cond = ((code == dic[f"_{name}_code"]) & (at >= dic[f"_{name}_from"])
            & (dic[f"_{name}_to"].isNull() | (at < dic[f"_{name}_to"])))
    return df.join(dic, cond, how).drop(f"_{name}_code", f"_{name}_from", f"_{name}_to")


# -- comments and carts ---------------------------------------------------------------

def comment_fact(feed: Feed) -> DataFrame:
    c = feed.changes("shop", "comment_info").where(F.col("op").isin("r", "c"))
    c = c.select("ts_ms", *_img(c, "shop", "comment_info"))
    j = _dic_at(feed, F.col("appraise"), F.col("ts_ms"), "appraise_name", c)
    return j.select(as_long("id").alias("id"), as_long("user_id").alias("user_id"), as_long("sku_id").alias("sku_id"),
                    as_long("order_id").alias("order_id"), "appraise", "appraise_name", "comment_txt",
                    ms_to_ts("create_time").alias("create_time"), F.col("ts_ms").alias("ts"))


def cart_adds(feed: Feed) -> DataFrame:
    """Cart-add events with their arrival offset: new lines and quantity increases."""
    ch = feed.changes("shop", "cart_info")
    after_n, before_n = as_long(F.col("after")["sku_num"]), as_long(F.col("before")["sku_num"])
    added = (F.when(F.col("op").isin("r", "c"), after_n)
             .when((F.col("op") == "u") & before_n.isNotNull() & (after_n > before_n), after_n - before_n))
    x = ch.withColumn("added", added).where(F.col("added").isNotNull())
    return x.select(as_long(F.col("after")["id"]).alias("id"), as_long(F.col("after")["user_id"]).alias("user_id"),
                    as_long(F.col("after")["sku_id"]).alias("sku_id"), F.col("added").alias("sku_num"),
                    F.col("ts_ms").alias("ts"), "msg_offset")


def cart_add_fact(feed: Feed) -> DataFrame:
    return cart_adds(feed).drop("msg_offset")


def cart_state(feed: Feed) -> DataFrame:
    """Partial-update table keyed by (line id, day): per column the latest non-null value."""
    ch = feed.changes("shop", "cart_info").where(F.col("op").isin("r", "c", "u"))
    ch = ch.withColumn("ds", biz_day_of_ms(F.col("ts_ms"))).withColumn("id", F.col("after")["id"])
    cols = ["user_id", "sku_id", "sku_num", "is_ordered", "create_time", "operate_time"]
    order = F.struct("ts_ms", "msg_offset")
    aggs = [F.max_by(F.col("after")[c], F.when(F.col("after")[c].isNotNull(), order)).alias(c) for c in cols]
    s = ch.groupBy("id", "ds").agg(*aggs)
    return s.select(as_long("id").alias("id"), "ds", as_long("user_id").alias("user_id"),
                    as_long("sku_id").alias("sku_id"), as_long("sku_num").alias("sku_num"), "is_ordered",
                    ms_to_ts("create_time").alias("create_time"), ms_to_ts("operate_time").alias("operate_time"))


# -- order lines -----------------------------------------------------------------------

def _within(a: Column, b: Column, lo_ms: int, hi_ms: int) -> Column:
    """``b`` lies in ``[a + lo, a + hi]`` (inclusive)."""
    return (b >= a + F.lit(lo_ms)) & (b <= a + F.lit(hi_ms))


def order_detail_fact(feed: Feed, horizon_ms: int = 10_000) -> DataFrame:
    """Final row per order line: the line joined to its order's insert (inner) and
    its activity and coupon rows (left), each within the horizon."""
    lines = feed.changes("shop", "order_detail").where(F.col("op").isin("r", "c"))
    lines = lines.select(F.col("ts_ms").alias("l_ts"), F.col("msg_offset").alias("l_off"),
                         *_img(lines, "shop", "order_detail"))
    orders = feed.changes("shop", "order_info").where(F.col("op").isin("r", "c")).select(
        F.col("after")["id"].alias("o_id"), F.col("after")["user_id"].alias("user_id"),
        F.col("after")["province_id"].alias("province_id"), F.col("ts_ms").alias("o_ts"),
        F.col("msg_offset").alias("o_off"))
    acts = feed.changes("shop", "order_detail_activity").where(F.col("op").isin("r", "c")).select(
        F.col("after")["order_detail_id"].alias("a_line"), F.col("after")["activity_id"].alias("activity_id"),
        F.col("after")["activity_rule_id"].alias("activity_rule_id"), F.col("ts_ms").alias("a_ts"),
        F.col("msg_offset").alias("a_off"))
    cps = feed.changes("shop", "order_detail_coupon").where(F.col("op").isin("r", "c")).select(
        F.col("after")["order_detail_id"].alias("c_line"), F.col("after")["coupon_id"].alias("coupon_id"),
        F.col("ts_ms").alias("c_ts"), F.col("msg_offset").alias("c_off"))
    j = lines.join(orders, (lines["order_id"] == orders["o_id"]) & _within(F.col("l_ts"), F.col("o_ts"), -horizon_ms, horizon_ms))
    j = j.join(acts, (j["id"] == acts["a_line"]) & _within(F.col("l_ts"), F.col("a_ts"), -horizon_ms, horizon_ms), "left")
    j = j.join(cps, (j["id"] == cps["c_line"]) & _within(F.col("l_ts"), F.col("c_ts"), -horizon_ms, horizon_ms), "left")
    row = F.struct(
        as_long("order_id").alias("order_id"), as_long("user_id").alias("user_id"), as_long("sku_id").alias("sku_id"),
        as_long("province_id").alias("province_id"), as_long("activity_id").alias("activity_id"),
        as_long("activity_rule_id").alias("activity_rule_id"), as_long("coupon_id").alias("coupon_id"),
        as_long("sku_num").alias("sku_num"),
        (as_long("sku_num") * as_money("order_price")).cast("decimal(16,2)").alias("split_original_amount"),
        as_money("split_activity_amount").alias("split_activity_amount"),
        as_money("split_coupon_amount").alias("split_coupon_amount"),
        as_money("split_total_amount").alias("split_total_amount"), ms_to_ts("create_time").alias("create_time"),
        F.col("l_ts").alias("ts"))
    # the upsert keeps the last version emitted for a line: the one joined last
    last = F.struct(F.greatest("l_off", "o_off", F.coalesce("a_off", F.lit(-1)), F.coalesce("c_off", F.lit(-1))),
                    F.coalesce("a_off", F.lit(-1)), F.coalesce("c_off", F.lit(-1)))
    final = j.groupBy(F.col("id")).agg(F.max_by(row, last).alias("r"))
    return final.select(as_long("id").alias("id"), "r.*")


ORDER_LINE_COLUMNS = ["id", "order_id", "user_id", "sku_id", "province_id", "activity_id", "activity_rule_id",
                      "coupon_id", "sku_num", "split_original_amount", "split_activity_amount", "split_coupon_amount",
                      "split_total_amount"]


def order_cancel_fact(feed: Feed, horizon_ms: int = 30 * MINUTE + 5_000, lines: DataFrame | None = None) -> DataFrame:
    """Lines of cancelled orders; ``lines`` are the feed's ``order_detail_fact``, if at hand."""
    u = feed.changes("shop", "order_info").where(
        (F.col("op") == "u") & (F.col("before")["order_status"] == "1001") & (F.col("after")["order_status"] == "1003"))
    cancels = u.select(as_long(F.col("after")["id"]).alias("x_order"), F.col("after")["operate_time"].alias("op_time"),
                       F.col("ts_ms").alias("x_ts"))
    lines = order_detail_fact(feed) if lines is None else lines
    j = lines.join(cancels, (lines["order_id"] == cancels["x_order"])
                   & _within(F.col("x_ts"), F.col("ts"), -horizon_ms, horizon_ms))
    return j.select(*ORDER_LINE_COLUMNS, ms_to_ts("op_time").alias("cancel_time"),
                    biz_day_of_ms(F.col("op_time")).alias("date_id"), F.col("x_ts").alias("ts"))


def pay_success_fact(feed: Feed, lines: DataFrame | None = None) -> DataFrame:
    """Lines of paid orders; ``lines`` are the feed's ``order_detail_fact``, if at hand."""
    status_before = F.col("before")["payment_status"]
    pays = feed.changes("shop", "payment_info").where(
        (F.col("op") == "u") & (F.col("after")["payment_status"] == "1602")
        & F.map_contains_key(F.coalesce(F.col("before"), F.create_map()), F.lit("payment_status"))
        & ~status_before.eqNullSafe(F.lit("1602")))
    pays = pays.select(as_long(F.col("after")["order_id"]).alias("p_order"),
                       F.col("after")["payment_type"].alias("payment_type"),
                       F.col("after")["callback_time"].alias("cb"), F.col("ts_ms").alias("p_ts"))
    pays = _dic_at(feed, F.col("payment_type"), F.col("p_ts"), "payment_type_name", pays)
    lines = order_detail_fact(feed) if lines is None else lines
    j = lines.join(pays, (lines["order_id"] == pays["p_order"])
                   & _within(F.col("p_ts"), F.col("ts"), -30 * MINUTE, 5_000))
    return j.select(*ORDER_LINE_COLUMNS, "payment_type", "payment_type_name", ms_to_ts("cb").alias("callback_time"),
                    biz_day_of_ms(F.col("cb")).alias("date_id"), F.col("p_ts").alias("ts"))


def order_refund_fact(feed: Feed, horizon_ms: int = 10_000) -> DataFrame:
    req = feed.changes("shop", "order_refund_info").where(F.col("op").isin("r", "c"))
    req = req.select(F.col("ts_ms").alias("r_ts"), *_img(req, "shop", "order_refund_info"))
    refunding = feed.changes("shop", "order_info").where(
        (F.col("op") == "u") & (F.col("after")["order_status"] == "1005")).select(
        F.col("after")["id"].alias("o_id"), F.col("after")["province_id"].alias("province_id"),
        F.col("ts_ms").alias("o_ts"), F.col("msg_offset").alias("o_off"))
    j = req.join(refunding, (req["order_id"] == refunding["o_id"])
                 & _within(F.col("r_ts"), F.col("o_ts"), -horizon_ms, horizon_ms))
    j = _dic_at(feed, F.col("refund_type"), F.col("r_ts"), "refund_type_name", j)
    j = _dic_at(feed, F.col("refund_reason_type"), F.col("r_ts"), "refund_reason_type_name", j)
    row = F.struct(as_long("user_id").alias("user_id"), as_long("order_id").alias("order_id"),
                   as_long("sku_id").alias("sku_id"), as_long("province_id").alias("province_id"),
                   F.col("refund_type").alias("refund_type_code"), "refund_type_name",
                   F.col("refund_reason_type").alias("refund_reason_type_code"), "refund_reason_type_name",
                   "refund_reason_txt", as_long("refund_num").alias("refund_num"),
                   as_money("refund_amount").alias("refund_amount"), ms_to_ts("create_time").alias("create_time"),
                   F.col("r_ts").alias("ts"))
    final = j.groupBy("id").agg(F.max_by(row, F.struct("o_ts", "o_off")).alias("r"))
    return final.select(as_long("id").alias("id"), "r.*")


def refund_pay_success_fact(feed: Feed, horizon_ms: int = 5_000) -> DataFrame:
    pays = feed.changes("shop", "refund_payment").where(
        (F.col("op") == "u") & (F.col("after")["refund_status"] == "1602"))
    pays = pays.select(F.col("ts_ms").alias("p_ts"), F.col("msg_offset").alias("p_off"),
                       *_img(pays, "shop", "refund_payment"))
    approved = feed.changes("shop", "order_refund_info").where(
        (F.col("op") == "u") & (F.col("after")["refund_status"] == "0705")).select(
        F.col("after")["order_id"].alias("r_order"), F.col("after")["sku_id"].alias("r_sku"),
        F.col("after")["refund_num"].alias("refund_num"), F.col("ts_ms").alias("r_ts"),
        F.col("msg_offset").alias("r_off"))
    refunded = feed.changes("shop", "order_info").where(
        (F.col("op") == "u") & (F.col("after")["order_status"] == "1006")).select(
        F.col("after")["id"].alias("o_id"), F.col("after")["user_id"].alias("user_id"),
        F.col("after")["province_id"].alias("province_id"), F.col("ts_ms").alias("o_ts"),
        F.col("msg_offset").alias("o_off"))
    j = pays.join(approved, (pays["order_id"] == approved["r_order"]) & (pays["sku_id"] == approved["r_sku"])
                  & _within(F.col("p_ts"), F.col("r_ts"), -horizon_ms, horizon_ms))
    j = j.join(refunded, (j["order_id"] == refunded["o_id"]) & _within(F.col("p_ts"), F.col("o_ts"), -horizon_ms, horizon_ms))
    j = _dic_at(feed, F.col("payment_type"), F.col("p_ts"), "payment_type_name", j)
    row = F.struct(as_long("user_id").alias("user_id"), as_long("order_id").alias("order_id"),
                   as_long("sku_id").alias("sku_id"), as_long("province_id").alias("province_id"),
                   F.col("payment_type").alias("payment_type_code"), "payment_type_name",
                   as_long("refund_num").alias("refund_num"), as_money("total_amount").alias("refund_amount"),
                   ms_to_ts("callback_time").alias("callback_time"),
                   biz_day_of_ms(F.col("callback_time")).alias("date_id"), F.col("p_ts").alias("ts"))
    final = j.groupBy("id").agg(F.max_by(row, F.struct("r_ts", "r_off", "o_ts", "o_off")).alias("r"))
    return final.select(as_long("id").alias("id"), "r.*")


# -- comments with orders, templates and moderation ---------------------------------------

def comment_order_wide(feed: Feed, horizon_ms: int = MINUTE) -> DataFrame:
    c = feed.changes("shop", "comment_info").where(F.col("op").isin("r", "c"))
    c = c.select(F.col("ts_ms"), *_img(c, "shop", "comment_info"))
    c = _dic_at(feed, F.col("appraise"), F.col("ts_ms"), "appraise_name", c, how="left") \
        .withColumn("appraise_name", F.coalesce("appraise_name", F.lit("N/A")))
    orders = feed.changes("shop", "order_info").select(
        F.coalesce(F.col("after")["id"], F.col("before")["id"]).alias("o_id"),
        F.transform_keys(F.col("after"), lambda k, v: F.concat(F.lit("info_"), k)).alias("order_info"),
        F.col("ts_ms").alias("info_ts_ms"))
    j = c.join(orders, (c["order_id"] == orders["o_id"]) & _within(F.col("ts_ms"), F.col("info_ts_ms"), -horizon_ms, horizon_ms))
    return j.select(as_long("id").alias("id"), as_long("user_id").alias("user_id"), "nick_name",
                    as_long("sku_id").alias("sku_id"), as_long("order_id").alias("order_id"), "appraise",
                    "appraise_name", "comment_txt", "order_info", "info_ts_ms", "ts_ms",
                    biz_day_text(F.col("ts_ms")).alias("ds"))


def template_text(appraise_name: Column, trade_body: Column) -> Column:
    """Comment text from the appraisal name and the first 20 characters of the order title."""
    title = F.when(F.length(trade_body) > 20, F.concat(F.substring(trade_body, 1, 20), F.lit("..."))).otherwise(trade_body)
    return (F.when(appraise_name == "好评", F.concat(F.lit("👍 "), title, F.lit(" 物超所值，使用体验很棒！")))
            .when(appraise_name == "中评", F.concat(F.lit("➖ "), title, F.lit(" 中规中矩，有待提升。")))
            .when(appraise_name == "差评", F.concat(F.lit("👎 "), title, F.lit(" 不太满意，需要改进。")))
            .otherwise(F.concat(F.lit("📝 对"), title, F.lit("的"), appraise_name, F.lit("评价"))))


def comment_template(feed: Feed) -> DataFrame:
    w = comment_order_wide(feed)
    txt = F.col("comment_txt")
    text = F.when(txt.isNotNull() & (F.trim(txt) != ""), txt).otherwise(
        template_text(F.col("appraise_name"), F.col("order_info")["info_trade_body"]))
    return w.select("id", "info_ts_ms", text.alias("comment_text"))


def moderate(comments: DataFrame, sensitive: DataFrame) -> DataFrame:
    """Grade each comment (``msg``): P0 when the last comma-separated token is a word of level
    P0, else P1 with the words of that level found, in order of first occurrence.

    ``sensitive`` has ``word`` and ``level`` and may be of any length. Equal texts are searched once.
    """
    last_token = F.substring_index("msg", ",", -1)
    blocklist = sensitive.where("level = 'P0'").select(F.col("word").alias("_blocked")).distinct()
    found = words_in_texts(comments.select("msg").distinct(), "msg", "msg", sensitive.where("level = 'P1'"))
    graded = comments.join(blocklist, last_token == F.col("_blocked"), "left").join(found, "msg", "left")
    blocked, hits = F.col("_blocked").isNotNull(), F.coalesce("words", F.array().cast("array<string>"))
    return graded.select(
        *comments.columns, F.when(blocked, 1).otherwise(0).alias("is_violation"),
        F.when(blocked, F.lit("P0")).when(F.size(hits) > 0, F.lit("P1")).otherwise(F.lit("")).alias("violation_grade"),
        F.when(blocked, last_token).when(F.size(hits) > 0, F.array_join(hits, ", ")).otherwise(F.lit(""))
        .alias("violation_msg"))


def moderate_comments(feed: Feed, day=DEFAULT_RUN_DAY) -> DataFrame:
    wide = comment_order_wide(feed)
    txt = F.col("comment_txt")
    text = F.when(txt.isNotNull() & (F.trim(txt) != ""), txt).otherwise(
        template_text(F.col("appraise_name"), F.col("order_info")["info_trade_body"]))
    rows = wide.select("order_id", "ts_ms", "user_id", F.col("order_info")["info_consignee"].alias("consignee"), "ds",
                       text.alias("msg"), "info_ts_ms")
    # one row per (order_id, ts_ms): the first by order change time
    rows = rows.groupBy("order_id", "ts_ms").agg(F.min_by(F.struct("user_id", "consignee", "ds", "msg"),
                                                          F.struct("info_ts_ms", "msg")).alias("r")) \
        .select("order_id", "ts_ms", "r.*")
    checkpoint_root(feed.all.sparkSession)
    return moderate(rows.checkpoint(), feed.shop("sensitive_words", day).select("word", "level"))


def comment_ban_list(moderated: DataFrame) -> DataFrame:
    """Users with at least one comment of grade P0: how many, with which words and when, and how many of grade P1."""
    def of(grade: str, value: Column) -> Column:
        return F.when(F.col("violation_grade") == grade, value)

    return moderated.where("user_id is not null").groupBy(as_long("user_id").alias("user_id")).agg(
        F.count(of("P0", F.lit(1))).alias("violations"), F.count(of("P1", F.lit(1))).alias("warnings"),
        F.array_sort(F.collect_set(of("P0", F.col("violation_msg")))).alias("violation_words"),
        F.min(of("P0", F.col("ts_ms"))).alias("first_ts"), F.max(of("P0", F.col("ts_ms"))).alias("last_ts")).where("violations > 0")


def comment_dedup_bloom(feed: Feed) -> DataFrame:
    """Passing (order_id, ts_ms) keys of the comment stream.

    The stream form uses a per-order approximate filter (at most 1 % of first
    occurrences wrongly dropped, never a repeat passed); the batch form is
    exact, which meets the same bound with no false drops.
    """
    t = comment_order_wide(feed).select("order_id", "ts_ms")
    return t.dropDuplicates(["order_id", "ts_ms"])


# -- rule-driven routing ----------------------------------------------------------------

def _rules_at(feed: Feed, table: str) -> DataFrame:
    return feed.instant_versions("shop", table).withColumnRenamed("valid_from", "_rfrom").withColumnRenamed("valid_to", "_rto")


def _rule_applies(ts: Column) -> Column:
    return (ts >= F.col("_rfrom")) & (F.col("_rto").isNull() | (ts < F.col("_rto")))


def _keep_columns(image: Column, sink_columns: Column) -> Column:
    wanted = F.transform(F.split(sink_columns, ","), lambda s: F.trim(s))
    return F.map_filter(image, lambda k, v: F.array_contains(wanted, k))


def route_facts(feed: Feed) -> DataFrame:
    """Each non-delete change of a configured fact source, once per matching rule,
    reduced to the rule's columns; repeated deliveries give repeated rows."""
    rules = _rules_at(feed, "table_process_dwd")
    ch = feed.all.where(F.col("op") != "d")
    j = ch.join(rules, (ch["table_name"] == rules["source_table"]) & (ch["db"] == "shop") & _rule_applies(F.col("ts_ms")))
    return j.select("sink_table", _keep_columns(F.col("after"), F.col("sink_columns")).alias("data"),
                    F.col("ts_ms").alias("ts"))


def table_resets(rule_changes: DataFrame) -> DataFrame:
    """``sink_table`` and ``reset_ms``: when a rule last dropped the table, or dropped it and created it anew.

    Deleting a rule drops its table, and so does changing it; a rule that names
    another table from then on drops the old one. No older row remains in it.
    """
    old, new = (F.col(image)["sink_table"] for image in ("before", "after"))
    named = F.when(F.col("op") == "d", F.array(old)).when(F.col("op") == "u", F.array_distinct(F.array(F.coalesce(old, new), new)))
    return (rule_changes.select(F.explode(named).alias("sink_table"), "ts_ms").where("sink_table is not null")
            .groupBy("sink_table").agg(F.max("ts_ms").alias("reset_ms")))


def since_reset(rows: DataFrame, resets: DataFrame) -> DataFrame:
    """Sink rows of changes since their table's last reset."""
    return rows.join(resets, "sink_table", "left").where("reset_ms is null or ts_ms >= reset_ms").drop("reset_ms")


def dimension_sync(feed: Feed) -> DataFrame:
    """Final content of the dimension sink tables under the changing rules."""
    rules = _rules_at(feed, "table_process_dim")
    ch = feed.all.where(F.col("db") == "shop")
    j = ch.join(rules, (ch["table_name"] == rules["source_table"]) & _rule_applies(F.col("ts_ms")))
    image = F.coalesce(F.col("after"), F.col("before"))
    j = since_reset(j.withColumn("row_key", F.md5(image[F.col("sink_row_key")])),
                    table_resets(feed.changes("shop", "table_process_dim")))
    last = j.groupBy("sink_table", "row_key").agg(F.max_by(
        F.struct("op", _keep_columns(F.col("after"), F.col("sink_columns")).alias("columns")),
        F.struct("ts_ms", "msg_offset")).alias("w"))
    return last.where(F.col("w.op") != "d").select("sink_table", "row_key", "w.columns")


def apply_dimension_rules(feed: Feed) -> DataFrame:
    """Create/drop lifecycle of sink tables from the rule table's changes.

    r and c create a table if absent, d drops it, u drops and recreates it (a
    renamed sink drops the old name). Folded per sink table with a lag over its
    events in time order.
    """
    ch = feed.changes("shop", "table_process_dim")
    new_name = F.col("after")["sink_table"]
    old_name = F.coalesce(F.col("before")["sink_table"], new_name)
    events = ch.select(
        "ts_ms", "msg_offset",
        F.explode(F.array_compact(F.array(
            F.when(F.col("op").isin("r", "c"), F.struct(new_name.alias("sink_table"), F.lit("create").alias("kind"))),
            F.when(F.col("op") == "d", F.struct(F.col("before")["sink_table"].alias("sink_table"), F.lit("drop").alias("kind"))),
            F.when((F.col("op") == "u") & (old_name != new_name), F.struct(old_name.alias("sink_table"), F.lit("drop").alias("kind"))),
            F.when(F.col("op") == "u", F.struct(new_name.alias("sink_table"), F.lit("recreate").alias("kind"))),
        ))).alias("e")).select("ts_ms", "msg_offset", "e.sink_table", "e.kind").where(F.col("sink_table").isNotNull())
    from pyspark.sql import Window
    w = Window.partitionBy("sink_table").orderBy("ts_ms", "msg_offset")
    exists_after = F.col("kind") != "drop"
    ev = events.withColumn("exists_after", exists_after) \
        .withColumn("exists_before", F.coalesce(F.lag("exists_after").over(w), F.lit(False)))
    created = (F.when(F.col("kind") == "recreate", 1)
               .when((F.col("kind") == "create") & ~F.col("exists_before"), 1).otherwise(0))
    return ev.groupBy("sink_table").agg(
        F.max_by("exists_after", F.struct("ts_ms", "msg_offset")).alias("exists_now"),
        F.sum(created).cast("bigint").alias("created_count"))


def dimension_lookup(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Point lookups of many keys at once: a semi-join of the keyed table with the keys."""
    return table.join(keys.select("row_key").distinct(), "row_key", "left_semi").select("row_key", "columns")


def sku_lookup_keys(feed: Feed) -> DataFrame:
    """Row keys of the SKUs that appear on order lines (the lookups an order stream makes)."""
    lines = feed.changes("shop", "order_detail")
    return lines.select(F.md5(F.col("after")["sku_id"]).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()


# -- entry points taking (spark, base) ----------------------------------------------------

def _run(fn):
    def run(spark, base):
        return fn(feed_of(spark, base))
    run.__name__ = f"{fn.__name__}_from"
    run.__doc__ = fn.__doc__
    return run


comment_fact_from = _run(comment_fact)
cart_add_fact_from = _run(cart_add_fact)
cart_state_from = _run(cart_state)
order_detail_fact_from = _run(order_detail_fact)
order_cancel_fact_from = _run(order_cancel_fact)
pay_success_fact_from = _run(pay_success_fact)
order_refund_fact_from = _run(order_refund_fact)
refund_pay_success_fact_from = _run(refund_pay_success_fact)
comment_order_wide_from = _run(comment_order_wide)
comment_template_from = _run(comment_template)
moderate_comments_from = _run(moderate_comments)
comment_dedup_bloom_from = _run(comment_dedup_bloom)
route_facts_from = _run(route_facts)
dimension_sync_stream_from = _run(dimension_sync)
apply_dimension_rules_from = _run(apply_dimension_rules)


def dimension_lookup_from(spark, base):
    feed = feed_of(spark, base)
    synced = dimension_sync(feed)
    rules = feed.shop("table_process_dim").where(F.col("source_table") == "sku_info").select("sink_table")
    return dimension_lookup(synced.join(rules, "sink_table", "left_semi"), sku_lookup_keys(feed))


# -- windowed KPIs over the change feed ---------------------------------------------------

def cart_uu_window(feed: Feed, size_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    """Users adding to cart for the first time that day, per 5 s event-time window."""
    adds = cart_adds(feed).select("user_id", "ts", "msg_offset", biz_day_of_ms(F.col("ts")).alias("day"))
    w = with_windows(adds, ["msg_offset"], "ts", size_ms, delay_ms)
    firsts = w.groupBy("user_id", "day").agg(
        F.min_by(F.struct("_stt", "_edt", "_late"), F.struct("ts", "msg_offset")).alias("f")).select("f.*")
    out = firsts.where("not _late").groupBy("_stt", "_edt").agg(F.count(F.lit(1)).alias("cart_add_uu_ct"))
    return out.select(*window_columns(), "cart_add_uu_ct")


def _at_instant(df: DataFrame, versions: DataFrame, key: Column, at: Column, prefix: str) -> DataFrame:
    v = versions.select(*[F.col(c).alias(f"{prefix}{c}") for c in versions.columns])
    cond = ((key == v[f"{prefix}row_key"]) & (at >= v[f"{prefix}valid_from"])
            & (v[f"{prefix}valid_to"].isNull() | (at < v[f"{prefix}valid_to"])))
    return df.join(v, cond, "left")


def sku_order_window(feed: Feed, size_ms: int = 10_000, delay_ms: int = 0) -> DataFrame:
    """Four order amounts per SKU and window, with the SKU's dimensions as of the window end."""
    lines = order_detail_fact(feed)
    offsets = feed.changes("shop", "order_detail").where(F.col("op").isin("r", "c")).groupBy(
        as_long(F.col("after")["id"]).alias("_line")).agg(F.max("msg_offset").alias("msg_offset"))
    lines = lines.join(offsets, lines["id"] == offsets["_line"]).drop("_line")
    w = on_time_windows(lines, ["msg_offset"], "ts", size_ms, delay_ms)
    zero = F.lit(0).cast("decimal(16,2)")
    sums = w.groupBy("_stt", "_edt", "sku_id").agg(
        F.sum(F.coalesce("split_original_amount", zero)).cast("decimal(16,2)").alias("original_amount"),
        F.sum(F.coalesce("split_activity_amount", zero)).cast("decimal(16,2)").alias("activity_reduce_amount"),
        F.sum(F.coalesce("split_coupon_amount", zero)).cast("decimal(16,2)").alias("coupon_reduce_amount"),
        F.sum("split_total_amount").cast("decimal(16,2)").alias("order_amount"))
    at = F.col("_edt")
    j = _at_instant(sums, feed.instant_versions("shop", "sku_info"), F.col("sku_id").cast("string"), at, "s_")
    j = _at_instant(j, feed.instant_versions("shop", "spu_info"), F.col("s_spu_id"), at, "p_")
    j = _at_instant(j, feed.instant_versions("shop", "base_trademark"), F.col("s_tm_id"), at, "t_")
    j = _at_instant(j, feed.instant_versions("shop", "base_category3"), F.col("s_category3_id"), at, "c3_")
    j = _at_instant(j, feed.instant_versions("shop", "base_category2"), F.col("c3_category2_id"), at, "c2_")
    j = _at_instant(j, feed.instant_versions("shop", "base_category1"), F.col("c2_category1_id"), at, "c1_")
    return j.select(*window_columns(), "sku_id", F.col("s_sku_name").alias("sku_name"),
                    as_long("s_spu_id").alias("spu_id"), F.col("p_spu_name").alias("spu_name"),
                    as_long("s_tm_id").alias("tm_id"), F.col("t_tm_name").alias("tm_name"),
                    as_long("c2_category1_id").alias("category1_id"), F.col("c1_name").alias("category1_name"),
                    as_long("c3_category2_id").alias("category2_id"), F.col("c2_name").alias("category2_name"),
                    as_long("s_category3_id").alias("category3_id"), F.col("c3_name").alias("category3_name"),
                    "original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_amount")


cart_uu_window_from = _run(cart_uu_window)
sku_order_window_from = _run(sku_order_window)


# -- reference SQL (DuckDB) ------------------------------------------------------------------


CART_ADD_FACT_SQL = f"""
with {FEED_SQL},
c as (select distinct op, before, after, source, ts_ms from feed where source['db'] = 'shop' and source['table'] = 'cart_info')
select cast(after['id'] as bigint) id, cast(after['user_id'] as bigint) user_id, cast(after['sku_id'] as bigint) sku_id,
  case when op in ('r', 'c') then cast(after['sku_num'] as bigint)
       else cast(after['sku_num'] as bigint) - cast(before['sku_num'] as bigint) end sku_num, ts_ms ts
from c
where (op in ('r', 'c') and after['sku_num'] is not null)
   or (op = 'u' and before['sku_num'] is not null and cast(after['sku_num'] as bigint) > cast(before['sku_num'] as bigint))
"""

COMMENT_FACT_SQL = f"""
with {FEED_SQL},
c as (select distinct op, after, ts_ms from feed
      where source['db'] = 'shop' and source['table'] = 'comment_info' and op in ('r', 'c')),
d as (select op, coalesce(after['dic_code'], before['dic_code']) code, after['dic_name'] name, ts_ms, msg_offset
      from feed where source['db'] = 'shop' and source['table'] = 'base_dic'),
named as (
  select c.*, (select case when d.op = 'd' then null else d.name end from d
               where d.code = c.after['appraise'] and d.ts_ms <= c.ts_ms
               order by d.ts_ms desc, d.msg_offset desc limit 1) appraise_name
  from c)
select cast(after['id'] as bigint) id, cast(after['user_id'] as bigint) user_id, cast(after['sku_id'] as bigint) sku_id,
  cast(after['order_id'] as bigint) order_id, after['appraise'] appraise, appraise_name, after['comment_txt'] comment_txt,
  epoch_ms(cast(after['create_time'] as bigint)) create_time, ts_ms ts
from named where appraise_name is not null
"""


def comment_ban_list_from(spark, base):
    return comment_ban_list(moderate_comments(feed_of(spark, base)))
