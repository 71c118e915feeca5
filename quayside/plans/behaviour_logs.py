"""Behaviour-log pipeline: parse, repair new-visitor flags, route, window.

These are the batch forms of the streaming jobs in ``quayside.streaming``: they
give the final result of running the stream over a whole table of lines. The
repair and first-of-day flags are per-device aggregates (``min_by`` with
map-side combine), so the bot device that sends a tenth of all lines never has
its records sorted or gathered in one task; the joins back to the records are
left to adaptive execution, which splits the skewed device's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keywords import keyword_splitter
from quayside.functions.time import biz_day_of_ms
from quayside.operators.arrival import window_columns, with_windows
from quayside.operators.word_search import words_in_texts
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.sources.app_logs import log_lines, parse_lines
from quayside.sources.cdc import Feed

ROUTES = ("err", "start", "display", "action", "page")


def parse_logs(lines: DataFrame) -> DataFrame:
    """Every non-null line with ``is_dirty`` (true unless it is a JSON object)."""
    return parse_lines(lines).select("recv_ms", "line", "is_dirty")


def log_events(lines: DataFrame) -> DataFrame:
    """Parsed records in arrival order: ``_arrival`` is the table position,
    ``day`` the business day of ``ts``."""
    with_pos = lines.withColumn("_arrival", F.monotonically_increasing_id())
    recs = parse_lines(with_pos).where(~F.col("is_dirty"))
    return recs.select("recv_ms", "_arrival", "line", "rec.*").withColumn("day", biz_day_of_ms(F.col("ts")))


def first_visit_days(events: DataFrame) -> DataFrame:
    """Per device, the first-visit day the repair state settles on.

    The first record of a device (by ts, then arrival time, then text) sets the
    state: its own day when it claims to be new, else the day before.
    """
    recs = events.where(F.col("common.mid").isNotNull())
    first = recs.groupBy(F.col("common.mid").alias("mid")).agg(
        F.min_by(F.struct(F.col("common.is_new").alias("is_new"), F.col("day")),
                 F.struct("ts", "recv_ms", "line")).alias("f"))
    state = F.when(F.col("f.is_new") == "1", F.col("f.day")).otherwise(F.date_sub(F.col("f.day"), 1))
    return first.select("mid", state.alias("first_day"))


def repaired(events: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Records with ``common.is_new`` corrected from each device's first-visit day.

    ``state`` (``mid, first_day``) is the keyed repair state; by default it is
    derived from the records themselves.
    """
    state = first_visit_days(events) if state is None else state
    j = events.join(state, F.col("common.mid") == state["mid"], "left")
    claimed = F.col("common.is_new")
    fixed = F.when(F.col("common.mid").isNull(), claimed).when(
        claimed == "1", F.when(F.col("first_day") == F.col("day"), F.lit("1")).otherwise(F.lit("0"))).otherwise(claimed)
    return j.withColumn("claimed_is_new", claimed).withColumn("common", F.col("common").withField("is_new", fixed)) \
        .drop("mid", "first_day")


def repair_is_new(lines: DataFrame) -> DataFrame:
    r = repaired(log_events(lines)).where(F.col("common.mid").isNotNull())
    return r.select("recv_ms", F.col("common.mid").alias("mid"), "ts", "claimed_is_new",
                    F.col("common.is_new").alias("is_new"))


def routed(events: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """One row per emitted item: ``route`` and the item's fields (``payload`` JSON)."""
    r = repaired(events, state)
    record = F.struct("common", "page", "start", "displays", "actions", "ts")
    page_record = F.struct("common", "page", "ts")
    items = F.array_compact(F.array(
        F.when(F.col("err").isNotNull(), F.struct(F.lit("err").alias("route"), F.to_json("err").alias("payload"))),
        F.when(F.col("start").isNotNull(), F.struct(F.lit("start").alias("route"), F.to_json(record).alias("payload"))),
        F.when(F.col("start").isNull(), F.struct(F.lit("page").alias("route"), F.to_json(page_record).alias("payload"))),
    ))
    displays = F.when(F.col("start").isNull(), F.transform(F.coalesce("displays", F.array()), lambda d: F.struct(
        F.lit("display").alias("route"),
        F.to_json(F.struct(F.col("common"), F.col("page"), d.alias("display"), F.col("ts"))).alias("payload"))))
    actions = F.when(F.col("start").isNull(), F.transform(F.coalesce("actions", F.array()), lambda a: F.struct(
        F.lit("action").alias("route"),
        F.to_json(F.struct(F.col("common"), F.col("page"), a.alias("action"))).alias("payload"))))
    all_items = F.concat(items, F.coalesce(displays, F.array()), F.coalesce(actions, F.array()))
    return r.select("recv_ms", "_arrival", "common", "page", "ts", "day",
                    F.explode(all_items).alias("item")).select("*", "item.route", "item.payload").drop("item")


def split_logs(lines: DataFrame) -> DataFrame:
    return routed(log_events(lines)).select("route", "payload")


def route_counts(lines: DataFrame) -> DataFrame:
    """Rows per output of the log router: dirty lines and the five routes."""
    dirty = parse_logs(lines).where("is_dirty").agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit("dirty").alias("route"), "row_count")
    routes = routed(log_events(lines)).groupBy("route").agg(F.count(F.lit(1)).alias("row_count"))
    return dirty.unionByName(routes)


def page_events(lines: DataFrame) -> DataFrame:
    """Page-route records (no start object), repairs applied, repeats kept.

    Selected straight from the repaired records: the display and action arrays
    the full router explodes are not needed here.
    """
    r = repaired(log_events(lines)).where(F.col("start").isNull())
    return r.select("recv_ms", "_arrival", "common", "page", "ts", "day", F.lit("page").alias("route"))


# -- windowed traffic KPIs ----------------------------------------------------------

ARRIVAL = ["recv_ms", "_arrival"]


def _page_windows(lines: DataFrame, size_ms: int, delay_ms: int, **columns) -> DataFrame:
    """Page records as narrow rows (``ts``, ``day``, arrival order and ``columns``) with their windows."""
    slim = page_events(lines).select("ts", "day", *ARRIVAL, *[c.alias(name) for name, c in columns.items()])
    return with_windows(slim, ARRIVAL, "ts", size_ms, delay_ms)


def _first_of_day(df: DataFrame, keys: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of each key's first record of each day, by event time, then arrival."""
    return df.groupBy(*keys, "day").agg(F.min_by(F.struct(*keep), F.struct("ts", *ARRIVAL)).alias("_f")) \
        .select(*keys, "day", "_f.*")


def traffic_window(lines: DataFrame, size_ms: int = 10_000, delay_ms: int = 3_000) -> DataFrame:
    common, page = F.col("common"), F.col("page")
    keys = ["vc", "ch", "ar", "is_new"]
    pages = _page_windows(lines, size_ms, delay_ms, mid=common.mid, last=page.last_page_id, during=page.during_time,
                          **{k: common[k] for k in keys})
    # First visits are added as rows of their own, so no join meets a device with very many records.
    firsts = _first_of_day(pages.where("mid is not null"), ["mid"], ["_stt", "_edt", "_late", *keys])
    none = F.lit(0).cast("bigint")
    rows = pages.where("not _late").select(
        "_stt", "_edt", *keys, none.alias("uv"), F.when(F.coalesce("last", F.lit("")) == "", 1).otherwise(0).alias("sv"),
        F.lit(1).alias("pv"), F.col("during").alias("dur")).unionByName(firsts.where("not _late").select(
            "_stt", "_edt", *keys, F.lit(1).cast("bigint").alias("uv"), F.lit(0).alias("sv"), F.lit(0).alias("pv"),
            F.lit(None).cast(pages.schema["during"].dataType).alias("dur")))
    out = rows.groupBy("_stt", "_edt", *keys).agg(
        F.sum("uv").alias("uv_ct"), F.sum("sv").alias("sv_ct"), F.sum("pv").alias("pv_ct"),
        F.coalesce(F.sum("dur"), F.lit(0)).cast("bigint").alias("dur_sum"))
    return out.select(*window_columns(), *keys, "uv_ct", "sv_ct", "pv_ct", "dur_sum")


def home_detail_uv_window(lines: DataFrame, size_ms: int = 5_000, delay_ms: int = 0) -> DataFrame:
    pages = _page_windows(lines, size_ms, delay_ms, mid=F.col("common.mid"), pid=F.col("page.page_id"))
    seen = pages.where(F.col("mid").isNotNull() & F.col("pid").isin("home", "good_detail"))
    firsts = _first_of_day(seen, ["mid", "pid"], ["_stt", "_edt", "_late"]).where("not _late")
    out = firsts.groupBy("_stt", "_edt").agg(
        F.sum(F.when(F.col("pid") == "home", 1).otherwise(0)).cast("bigint").alias("home_uv_ct"),
        F.sum(F.when(F.col("pid") == "good_detail", 1).otherwise(0)).cast("bigint").alias("good_detail_uv_ct"))
    return out.select(*window_columns(), "home_uv_ct", "good_detail_uv_ct")


def login_window(lines: DataFrame, size_ms: int = 1_000, delay_ms: int = 0) -> DataFrame:
    pages = _page_windows(lines, size_ms, delay_ms, uid=F.col("common.uid"), last=F.col("page.last_page_id"))
    logins = pages.where(F.col("uid").isNotNull() & F.coalesce("last", F.lit("")).isin("", "login"))
    firsts = _first_of_day(logins, ["uid"], ["_stt", "_edt", "_late"])
    previous = F.lag("day").over(Window.partitionBy("uid").orderBy("day"))
    back = F.coalesce(F.datediff("day", previous) >= 8, F.lit(False))
    out = firsts.withColumn("_back", back).where("not _late").groupBy("_stt", "_edt").agg(
        F.sum(F.col("_back").cast("int")).cast("bigint").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct"))
    return out.select(*window_columns(), "back_ct", "uu_ct")


def catalogue_dictionary(feed: Feed, day=DEFAULT_RUN_DAY) -> DataFrame:
    """Segmentation dictionary (``word``): category names of all levels and brand names."""
    names = None
    for table, col in (("base_category1", "name"), ("base_category2", "name"), ("base_category3", "name"),
                       ("base_trademark", "tm_name")):
        part = feed.shop(table, day).select(F.col(col).alias("word"))
        names = part if names is None else names.unionByName(part)
    return names.where(F.length("word") >= 2).distinct()


def _is_search() -> Column:
    return (F.col("page.last_page_id") == "search") & (F.col("page.item_type") == "keyword") \
        & (F.trim(F.col("page.item")) != "")


def _keywords_of(searches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``keywords`` to rows with a ``search`` text; each different text is split once."""
    texts = searches.select("search").distinct()
    found = words_in_texts(texts, "search", "search", dictionary)
    split = texts.join(found, "search", "left").select("search", keyword_splitter()("search", "words").alias("keywords"))
    return searches.join(split, "search")


def keyword_window(lines: DataFrame, dictionary: DataFrame, size_ms: int = 3 * 86_400_000,
                   delay_ms: int = 5_000) -> DataFrame:
    pages = _page_windows(lines, size_ms, delay_ms, search=F.when(_is_search(), F.col("page.item")))
    # Equal searches are counted first, so a popular one is a single row a window.
    asked = pages.where("not _late and search is not null").groupBy("_stt", "_edt", "search").agg(
        F.count(F.lit(1)).alias("n"))
    words = _keywords_of(asked, dictionary).select("_stt", "_edt", "n", F.explode("keywords").alias("keyword"))
    out = words.groupBy("_stt", "_edt", "keyword").agg(F.sum("n").alias("keyword_count"))
    return out.select(*window_columns(), "keyword", "keyword_count")


def split_keywords(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each search of the log with its keywords, one row per keyword."""
    asked = page_events(lines).where(_is_search()).select(F.col("page.item").alias("search"))
    return _keywords_of(asked, dictionary).select("search", F.posexplode("keywords").alias("pos", "keyword"))


# -- device and search profile --------------------------------------------------------

def device_search_events(lines: DataFrame) -> DataFrame:
    p = page_events(lines)
    return p.select(
        F.coalesce(F.col("common.uid"), F.lit("-1")).alias("uid"),
        F.substring_index(F.col("common.os"), " ", 1).alias("os_name"),
        F.col("common.ch").alias("ch"), F.col("common.md").alias("md"), F.col("common.ba").alias("ba"),
        F.col("common.vc").alias("vc"), F.col("common.ar").alias("ar"),
        F.when(F.col("page.item_type") == "keyword", F.col("page.item")).alias("search"), "ts").distinct()


def user_activity_profile(lines: DataFrame) -> DataFrame:
    ev = device_search_events(lines).where(F.col("uid") != "-1")

    def joined(c):
        return F.array_join(F.array_sort(F.collect_set(c)), ",")

    return ev.groupBy("uid").agg(
        F.count(F.lit(1)).alias("pv"), joined("os_name").alias("os"), joined("ch").alias("ch"),
        joined("md").alias("md"), joined("ba").alias("ba"), joined("search").alias("search_list"),
        F.max_by("os_name", F.when(F.col("os_name").isNotNull(), F.struct("ts", "os_name"))).alias("latest_os"),
        F.max_by("search", F.when(F.col("search").isNotNull(), F.struct("ts", "os_name"))).alias("latest_search"),
        F.max("ts").alias("ts"))


# -- sinks keyed by device and by day --------------------------------------------------

HOT_DEVICES = ("mid_88",)


def hash_bucket(key, n: int = 128, hot_keys=HOT_DEVICES):
    """Bucket of a key: listed hot keys get buckets n, n+1, ...; others the last
    three hex digits of the key's md5, as a number, modulo n."""
    k = F.col(key) if isinstance(key, str) else key
    b = F.pmod(F.conv(F.substring(F.md5(k), -3, 3), 16, 10).cast("int"), F.lit(n))
    for i, hot in enumerate(hot_keys):
        b = F.when(k == hot, F.lit(n + i)).otherwise(b)
    return F.lpad(b.cast("string"), 4, "0")


def hash_bucket_counts(lines: DataFrame, n: int = 128, hot_keys=HOT_DEVICES) -> DataFrame:
    ev = parse_lines(lines).where(~F.col("is_dirty") & F.col("rec.common.mid").isNotNull())
    return ev.groupBy(F.col("rec.common.mid").alias("mid")).agg(F.count(F.lit(1)).alias("line_count")) \
        .select("mid", hash_bucket("mid", n, hot_keys).alias("bucket_name"), "line_count")


def write_hash_buckets(lines: DataFrame, out_dir: str, n: int = 128, hot_keys=HOT_DEVICES,
                       writers_per_bucket: int = 16) -> None:
    """Write JSON lines partitioned by device bucket; hot devices get their own buckets.

    Rows are spread over ``writers_per_bucket`` tasks per bucket (a salt from
    the line's hash), so a hot device's bucket is written by many tasks, each
    producing its own files in the bucket's folder.
    """
    ev = parse_lines(lines).where(~F.col("is_dirty") & F.col("rec.common.mid").isNotNull())
    salt = F.pmod(F.xxhash64("line", "recv_ms"), F.lit(writers_per_bucket))
    ev.select("recv_ms", "line", hash_bucket(F.col("rec.common.mid"), n, hot_keys).alias("bucket_name")) \
        .repartition(F.col("bucket_name"), salt).write.mode("overwrite").partitionBy("bucket_name").parquet(out_dir)


def day_bucket(lines: DataFrame) -> DataFrame:
    """Per non-null line its day folder ``yyyyMMdd`` (UTC+8) or ``error_bucket``."""
    p = lines.where(F.col("line").isNotNull()).withColumn(
        "_ts", F.when(F.json_object_keys("line").isNotNull(), F.from_json("line", "ts bigint")["ts"]))
    ms = F.when(F.col("_ts") < F.lit(10_000_000_000), F.col("_ts") * 1000).otherwise(F.col("_ts"))
    return p.withColumn("bucket", F.coalesce(F.date_format(biz_day_of_ms(ms), "yyyyMMdd"), F.lit("error_bucket")))


def day_bucket_counts(lines: DataFrame) -> DataFrame:
    return day_bucket(lines).groupBy("bucket").agg(F.count(F.lit(1)).alias("line_count"))


def write_day_buckets(lines: DataFrame, out_dir: str) -> None:
    day_bucket(lines).select("recv_ms", "line", F.col("bucket").alias("day")).write.mode("overwrite") \
        .option("maxRecordsPerFile", 1_000_000).partitionBy("day").parquet(out_dir)


# -- entry points taking (spark, base) ------------------------------------------------

def parse_logs_from(spark, base):
    return parse_logs(log_lines(spark, base))


def repair_is_new_from(spark, base):
    return repair_is_new(log_lines(spark, base))


def split_logs_from(spark, base):
    return split_logs(log_lines(spark, base))


def traffic_window_from(spark, base):
    return traffic_window(log_lines(spark, base))


def home_detail_uv_window_from(spark, base):
    return home_detail_uv_window(log_lines(spark, base))


def login_window_from(spark, base):
    return login_window(log_lines(spark, base))


def keyword_window_from(spark, base):
    return keyword_window(log_lines(spark, base), catalogue_dictionary(feed_of(spark, base)))


def split_keywords_from(spark, base):
    return split_keywords(log_lines(spark, base), catalogue_dictionary(feed_of(spark, base)))


def device_search_events_from(spark, base):
    return device_search_events(log_lines(spark, base))


def user_activity_profile_from(spark, base):
    return user_activity_profile(log_lines(spark, base))


def hash_bucket_write_from(spark, base):
    return hash_bucket_counts(log_lines(spark, base))


def day_bucket_sink_from(spark, base):
    return day_bucket_counts(log_lines(spark, base))
