"""Laws of the streaming jobs, the column encryption and the log sinks."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from quayside.plans import behaviour_logs as logs
from quayside.plans import protection
from quayside.streaming import file_ingest, log_router


@pytest.fixture(scope="module")
def lines(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/app_log_lines.parquet")


def test_router_counts_equal_batch_routes(spark, sf_dir, lines, tmp_path):
    streamed = {r.route: r.row_count for r in log_router.log_stream_router(spark, sf_dir, str(tmp_path)).collect()}
    batch = {r.route: r.row_count for r in logs.route_counts(lines).collect()}
    for route in ("dirty", *logs.ROUTES):
        assert streamed.get(route, 0) == batch.get(route, 0), route


def test_file_ingest_reads_every_line_once(spark, sf_dir, lines, tmp_path):
    got = file_ingest.log_file_ingest(spark, sf_dir, str(tmp_path))
    assert got.count() == lines.count()
    assert got.exceptAll(lines.select("recv_ms", "line")).count() == 0
    assert lines.select("recv_ms", "line").exceptAll(got).count() == 0


def test_encryption_round_trip_and_tamper(spark, tmp_path):
    key = bytes(range(16))  # made-up key for the test
    # made-up personal values for the test, with a null and non-ASCII text
    df = spark.createDataFrame([(1, "13812345678", "a@b.cn", "张三"), (2, None, "x@y.com", "Ann")],
                               "id long, phone_num string, email string, name string")
    enc = protection.encrypt_columns(df, protection.DEFAULT_COLUMNS, key)
    rows = enc.collect()
    assert len(rows[0].name) == 28 + len("张三".encode())
    assert rows[1].phone_num is None
    again = protection.encrypt_columns(df, protection.DEFAULT_COLUMNS, key).collect()
    assert rows[0].email != again[0].email
    back = protection.decrypt_columns(enc, protection.DEFAULT_COLUMNS, key).orderBy("id").collect()
    assert [(r.phone_num, r.email, r.name, r.ok) for r in back] == [
        ("13812345678", "a@b.cn", "张三", True), (None, "x@y.com", "Ann", True)]
    as_hex = protection.encrypt_columns(df, protection.DEFAULT_COLUMNS, key, as_hex=True)
    ok = protection.decrypt_columns(as_hex, protection.DEFAULT_COLUMNS, key, from_hex=True).collect()
    assert all(r.ok for r in ok)
    for pos in (1, 30, 60):  # a byte of the IV, of the ciphertext and of the tag
        c = F.substring("email", pos, 1)
        other = F.when(c == "0", F.lit("1")).otherwise(F.lit("0"))
        flipped = as_hex.withColumn("email", F.concat(F.substring("email", 1, pos - 1), other,
                                                      F.expr(f"substring(email, {pos + 1})")))
        bad = protection.decrypt_columns(flipped, protection.DEFAULT_COLUMNS, key, from_hex=True).collect()
        assert all(not r.ok for r in bad), pos


def test_hash_buckets_match_python(lines):
    got = {r.mid: r.bucket_name for r in logs.hash_bucket_counts(lines).collect()}
    for mid, bucket in got.items():
        if mid == "mid_88":
            assert bucket == "0128"
        else:
            want = int(hashlib.md5(mid.encode()).hexdigest()[-3:], 16) % 128
            assert bucket == f"{want:04d}"


def test_day_buckets_match_python(lines):
    import datetime as dt
    want = {}
    for r in lines.collect():
        if r.line is None:
            continue
        try:
            obj = json.loads(r.line)
            ts = obj.get("ts") if isinstance(obj, dict) else None
        except ValueError:
            ts = None
        if isinstance(ts, bool) or not isinstance(ts, int):
            b = "error_bucket"
        else:
            ms = ts * 1000 if ts < 10_000_000_000 else ts
            b = (dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc) + dt.timedelta(hours=8)).strftime("%Y%m%d")
        want[b] = want.get(b, 0) + 1
    got = {r.bucket: r.line_count for r in logs.day_bucket_counts(lines).collect()}
    assert got == want


def test_repair_is_new_state_rule(spark):
    # made-up log lines for the test: device a claims new twice on different days, device b starts as old
    day1, day2 = 1796054400000, 1796054400000 + 86_400_000

    def rec(mid, is_new, ts):
        return json.dumps({"common": {"mid": mid, "is_new": is_new}, "page": {"page_id": "home"}, "ts": ts})

    rows = [(1, rec("a", "1", day1)), (2, rec("a", "1", day1 + 5)), (3, rec("a", "1", day2)),
            (4, rec("b", "0", day1)), (5, rec("b", "1", day2))]
    df = spark.createDataFrame(rows, "recv_ms long, line string")
    got = {(r.mid, r.ts): r.is_new for r in logs.repair_is_new(df).collect()}
    assert got == {("a", day1): "1", ("a", day1 + 5): "1", ("a", day2): "0", ("b", day1): "0", ("b", day2): "0"}


def test_streamed_dimension_sync_equals_batch(spark, sf_dir, tmp_path):
    from quayside.plans import realtime_cdc
    from quayside.plans.common import feed_of
    from quayside.streaming import dimension_sync
    streamed = dimension_sync.dimension_sync_stream(spark, sf_dir, str(tmp_path)) \
        .withColumn("columns", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("columns")))))
    batch = realtime_cdc.dimension_sync(feed_of(spark, sf_dir)) \
        .withColumn("columns", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("columns")))))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_landing_a_day_overwrites_only_that_day(spark, sf_dir, tmp_path):
    from quayside.plans import retail_jobs
    out = str(tmp_path / "ods")
    n1 = retail_jobs.land_day(spark, sf_dir, out, "2026-12-30")
    n2 = retail_jobs.land_day(spark, sf_dir, out, "2026-12-31")
    again = retail_jobs.land_day(spark, sf_dir, out, "2026-12-31")
    landed = spark.read.parquet(out)
    counts = {str(r.ds): r["count"] for r in landed.groupBy("ds").count().collect()}
    assert counts == {"2026-12-30": n1, "2026-12-31": n2} and again == n2


def test_bucket_writers_write_every_line_once(spark, lines, tmp_path):
    hashed, daily = str(tmp_path / "hash"), str(tmp_path / "day")
    logs.write_hash_buckets(lines, hashed)
    logs.write_day_buckets(lines, daily)
    per_bucket = {r.bucket_name: r["sum(line_count)"] for r in
                  logs.hash_bucket_counts(lines).groupBy("bucket_name").sum("line_count").collect()}
    written = {r.bucket_name: r["count"] for r in spark.read.parquet(hashed).groupBy("bucket_name").count().collect()}
    assert {f"{int(k):04d}": v for k, v in written.items()} == per_bucket
    day_counts = {r.bucket: r.line_count for r in logs.day_bucket_counts(lines).collect()}
    written_days = {str(r.day): r["count"] for r in spark.read.parquet(daily).groupBy("day").count().collect()}
    assert written_days == day_counts


def test_audit_log_upsert_is_idempotent(spark, sf_dir, tmp_path):
    from quayside.plans import retail_jobs
    from quayside.plans.common import feed_of
    table = str(tmp_path / "audit")
    first = retail_jobs.upsert_audit_log(spark, sf_dir, table)
    second = retail_jobs.upsert_audit_log(spark, sf_dir, table)
    direct = retail_jobs.cdc_audit_log(feed_of(spark, sf_dir))
    assert first.count() == second.count() == direct.count() == direct.select("id").distinct().count()
    assert second.exceptAll(direct).count() == 0


def test_latest_per_key(spark):
    from quayside.operators.ranking import latest_per_key
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, 1, "c"), (2, 1, "d")], "k int, t int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("t"), F.col("v")]).collect()}
    assert got == {1: "b", 2: "d"}
