"""Log and cart windows against sequential Python implementations of their definitions."""

import datetime as dt
import json

import pyarrow.parquet as pq

from quayside.plans import behaviour_logs as logs
from quayside.plans.common import feed_of
from quayside.plans.realtime_cdc import cart_adds, cart_uu_window

DAY_MS = 86_400_000
OFFSET = 8 * 3_600_000


def _day(ts):
    return (ts + OFFSET) // DAY_MS


def _records(path):
    table = pq.read_table(path).to_pylist()
    out = []
    for pos, row in enumerate(table):
        line = row["line"]
        if line is None:
            continue
        try:
            rec = json.loads(line)
        except ValueError:
            continue
        if isinstance(rec, dict):
            ts = rec.get("ts")
            out.append({"recv": row["recv_ms"], "pos": pos, "line": line, "rec": rec,
                        "ts": ts if isinstance(ts, int) and not isinstance(ts, bool) else None})
    return out


def _pages(recs):
    # repair: the first record of a device (by ts, arrival time, text) fixes its first-visit day
    first = {}
    for r in sorted((r for r in recs if (r["rec"].get("common") or {}).get("mid") is not None and r["ts"] is not None),
                    key=lambda r: (r["ts"], r["recv"], r["line"])):
        mid = r["rec"]["common"]["mid"]
        if mid not in first:
            claim = r["rec"]["common"].get("is_new")
            first[mid] = _day(r["ts"]) if claim == "1" else _day(r["ts"]) - 1
    pages = []
    for r in recs:
        if r["rec"].get("start") is not None or r["ts"] is None:
            continue
        common = r["rec"].get("common") or {}
        is_new = common.get("is_new")
        mid = common.get("mid")
        if mid is not None and is_new == "1":
            is_new = "1" if first.get(mid) == _day(r["ts"]) else "0"
        pages.append({**r, "mid": mid, "is_new": is_new, "common": common, "page": r["rec"].get("page") or {}})
    return pages


def _on_arrival(events, size, delay=0):
    """Each event with its window start and whether that window had closed, in order of arrival."""
    seen = None
    for e in sorted(events, key=lambda e: (e["recv"], e["pos"])):
        start = e["ts"] // size * size
        yield e, start, seen is not None and start + size <= seen - delay
        seen = e["ts"] if seen is None else max(seen, e["ts"])


def _first_per_day(events, key):
    firsts = {}
    for e in sorted(events, key=lambda e: (e["ts"], e["recv"], e["pos"])):
        if key(e) is not None:
            firsts.setdefault((key(e), _day(e["ts"])), id(e))
    return firsts


def _brute_traffic(recs, size=10_000, delay=3_000):
    pages = _pages(recs)
    firsts = _first_per_day(pages, lambda p: p["mid"])
    out = {}
    for p, stt, late in _on_arrival(pages, size, delay):
        if late:
            continue
        key = (stt, p["common"].get("vc"), p["common"].get("ch"), p["common"].get("ar"), p["is_new"])
        agg = out.setdefault(key, [0, 0, 0, 0])
        agg[0] += 1 if firsts.get((p["mid"], _day(p["ts"]))) == id(p) else 0
        last = p["page"].get("last_page_id")
        agg[1] += 1 if last in (None, "") else 0
        agg[2] += 1
        during = p["page"].get("during_time")
        agg[3] += during if isinstance(during, int) else 0
    return out


def test_traffic_window_matches_sequential_definition(spark, sf_dir):
    path = f"{sf_dir}/app_log_lines.parquet"
    want = _brute_traffic(_records(path))
    got = {}
    for r in logs.traffic_window(spark.read.parquet(path)).collect():
        stt = int(r.stt.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        got[(stt, r.vc, r.ch, r.ar, r.is_new)] = [r.uv_ct, r.sv_ct, r.pv_ct, r.dur_sum]
    assert got == want


def _start(row):
    return int(row.stt.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_login_window_matches_sequential_definition(spark, sf_dir):
    path = f"{sf_dir}/app_log_lines.parquet"
    pages = _pages(_records(path))
    firsts = _first_per_day(pages, lambda p: p["common"].get("uid") if p["page"].get("last_page_id") in (None, "", "login")
                            else None)
    days = {}
    for uid, day in firsts:
        days.setdefault(uid, []).append(day)
    want = {}
    for p, start, late in _on_arrival(pages, 1_000):
        uid, day = p["common"].get("uid"), _day(p["ts"])
        if not late and firsts.get((uid, day)) == id(p):
            earlier = [d for d in days[uid] if d < day]
            total = want.setdefault(start, [0, 0])
            total[0] += bool(earlier) and day - max(earlier) >= 8
            total[1] += 1
    assert {_start(r): [r.back_ct, r.uu_ct] for r in logs.login_window(spark.read.parquet(path)).collect()} == want


def test_home_and_detail_window_matches_sequential_definition(spark, sf_dir):
    path = f"{sf_dir}/app_log_lines.parquet"
    pages = _pages(_records(path))
    want = {}
    for place, name in enumerate(("home", "good_detail")):
        firsts = _first_per_day(pages, lambda p: p["mid"] if p["page"].get("page_id") == name else None)
        for p, start, late in _on_arrival(pages, 5_000):
            if not late and firsts.get((p["mid"], _day(p["ts"]))) == id(p):
                want.setdefault(start, [0, 0])[place] += 1
    got = logs.home_detail_uv_window(spark.read.parquet(path)).collect()
    assert {_start(r): [r.home_uv_ct, r.good_detail_uv_ct] for r in got} == want


def test_cart_window_matches_sequential_definition(spark, sf_dir):
    feed = feed_of(spark, sf_dir)
    adds = [{"recv": r.msg_offset, "pos": 0, "ts": r.ts, "user": r.user_id} for r in cart_adds(feed).collect()]
    firsts = _first_per_day(adds, lambda a: a["user"])
    want = {}
    for a, start, late in _on_arrival(adds, 5_000):
        if not late and firsts.get((a["user"], _day(a["ts"]))) == id(a):
            want[start] = want.get(start, 0) + 1
    assert {_start(r): r.cart_add_uu_ct for r in cart_uu_window(feed).collect()} == want
