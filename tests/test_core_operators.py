"""Core operators checked against brute-force Python on small frames the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.time import biz_day_of_ms, day_end_ms
from quayside.sources.cdc import ENVELOPE, Feed

DAY = 86_400_000
# 2026-12-01 00:00 UTC+8 in epoch ms
T0 = 1796054400000 - 8 * 3600 * 1000


def _feed(spark, rows):
    df = spark.createDataFrame(rows, ENVELOPE).withColumns(
        {"db": F.col("source")["db"], "table_name": F.col("source")["table"]})
    return Feed(spark, "unused", df)


def _src(table="promotion_refer"):
    return {"db": "shop", "table": table, "snapshot": "false", "server_id": "1"}


def _changes():
    # made-up change rows: key 1 inserted then updated twice on one day; key 2 inserted then deleted;
    # key 3 has a late-delivered older change and a repeated delivery
    return [
        (1, "c", None, {"id": "1", "refer_name": "a"}, _src(), T0 + 1000),
        (2, "u", {"refer_name": "a"}, {"id": "1", "refer_name": "b"}, _src(), T0 + 2000),
        (3, "u", {"refer_name": "b"}, {"id": "1", "refer_name": "c"}, _src(), T0 + DAY + 5),
        (4, "c", None, {"id": "2", "refer_name": "x"}, _src(), T0 + 10),
        (5, "d", {"id": "2", "refer_name": "x"}, None, _src(), T0 + DAY + 10),
        (7, "u", {"refer_name": "p"}, {"id": "3", "refer_name": "q"}, _src(), T0 + 3 * DAY),
        (6, "c", None, {"id": "3", "refer_name": "p"}, _src(), T0 + 100),
        (8, "u", {"refer_name": "p"}, {"id": "3", "refer_name": "q"}, _src(), T0 + 3 * DAY),
        (9, "c", None, {"id": "9", "refer_name": "z"}, _src("other"), T0),
    ]


def _brute_state(rows, until_ms):
    best = {}
    for off, op, before, after, src, ts in rows:
        if src["table"] != "promotion_refer" or ts >= until_ms:
            continue
        key = (after or before)["id"]
        if key not in best or (ts, off) > best[key][0]:
            best[key] = ((ts, off), op, after)
    return {k: v[2] for k, v in best.items() if v[1] != "d"}


def test_state_matches_brute_force(spark):
    rows = _changes()
    feed = _feed(spark, rows)
    for day in ("2026-11-30", "2026-12-01", "2026-12-02", "2026-12-03", "2026-12-04"):
        got = {r.row_key: dict(r.image) for r in feed.state("shop", "promotion_refer", day).collect()}
        assert got == _brute_state(rows, day_end_ms(day)), day


def test_day_versions_cover_each_day_end_state(spark):
    rows = _changes()
    feed = _feed(spark, rows)
    versions = feed.day_versions("shop", "promotion_refer", "2026-12-10").collect()
    for i in range(10):
        day = (dt.date(2026, 12, 1) + dt.timedelta(days=i)).isoformat()
        want = {k: v["refer_name"] for k, v in _brute_state(rows, day_end_ms(day)).items()}
        d = dt.date.fromisoformat(day)
        got = {r.row_key: r.refer_name for r in versions if r.start_day <= d <= r.end_day}
        assert got == want, day


def test_business_day_boundaries(spark):
    start = day_end_ms("2026-11-30")
    df = spark.createDataFrame([(start - 1,), (start,)], "ms long")
    got = [r.d for r in df.select(biz_day_of_ms("ms").alias("d")).collect()]
    assert got == [dt.date(2026, 11, 30), dt.date(2026, 12, 1)]
