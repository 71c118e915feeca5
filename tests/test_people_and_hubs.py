"""Identities, recommendations and hub backlogs against plain versions on made-up data."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.plans.common import feed_of
from quayside.plans.hub_backlog import hub_backlog
from quayside.plans.identities import one_id
from quayside.plans import recommendations
from quayside.plans.recommendations import purchases, recommend, sku_recommendations
from quayside.sources.cdc import Feed

CHANGE = ("msg_offset long, op string, before map<string,string>, after map<string,string>, source map<string,string>, ts_ms long, "
          "db string, table_name string")


def feed_from(spark, rows):
    """Made-up rows as snapshot reads: (db, table, image)."""
    return Feed(spark, "", spark.createDataFrame(
        [(n, "r", None, image, {"db": db, "table": table}, 1, db, table) for n, (db, table, image) in enumerate(rows)], CHANGE))


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000 + i, 999) for i in range(200)] + [(5000, 5000), (1, 0)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 999 for i in range(999, 1200)}}


def test_identities(spark):
    phone = "1380000{:04d}".format
    people = [("shop", "user_info", {"id": str(i), "phone_num": phone(i), "email": f"u{i + 1}@a.cn"}) for i in range(1, 40)]
    # The carrier's accounts tie each shop account to the next: one chain through all of them.
    people += [("tms", "user_info", {"id": str(i), "phone_num": phone(i + 1), "email": f"U{i + 1}@A.cn", "is_deleted": "0"}) for i in range(1, 39)]
    people += [("shop", "user_info", {"id": "77", "phone_num": "12", "email": "x"}), ("shop", "user_info", {"id": "78", "phone_num": "12", "email": None}),
               ("tms", "user_info", {"id": "99", "phone_num": phone(1), "is_deleted": "1"})]
    seen = [("m1", "77", "s1"), ("m1", "77", "s1"), ("m1", "78", "s2"), ("m2", "78", "s3"), ("m2", "78", "s4"), ("m2", "5", "s5"), ("m3", None, "s6"), ("m4", "404", "s7")]
    records = spark.createDataFrame([(s,) for s in seen], "common struct<mid: string, uid: string, sid: string>")
    got = {(r.node_type, r.node_id): (r.identity, r.members) for r in one_id(feed_from(spark, people), records).collect()}
    assert len(got) == 39 + 38 + 2 + 4
    assert {got["shop", str(i)] for i in range(1, 40)} | {got["tms", "1"]} == {("shop:1", 77)}
    assert got["device", "m1"] == got["shop", "77"] == ("device:m1", 2) and got["device", "m2"] == ("device:m2", 2)
    assert got["device", "m3"] == ("device:m3", 1) and got["device", "m4"] == ("device:m4", 1)


def test_recommendations_equal_brute_force(spark, small_dir):
    feed = feed_of(spark, small_dir)
    bought, buyers = defaultdict(set), defaultdict(set)
    for r in purchases(feed).collect():
        bought[r.user_id].add(r.sku_id)
        buyers[r.sku_id].add(r.user_id)
    want = set()
    for user, own in bought.items():
        scores = {b: math.floor(1e6 * sum(len(buyers[a] & buyers[b]) / math.sqrt(len(buyers[a]) * len(buyers[b])) for a in own) + 0.5) / 1e6
                  for b in buyers if b not in own}
        best = sorted((-s, b) for b, s in scores.items() if s > 0)[:10]
        want |= {(user, b, n + 1, -s) for n, (s, b) in enumerate(best)}
    assert {tuple(r) for r in sku_recommendations(feed).collect()} == want and want


def test_backlog_by_hour(spark):
    def at(hour, day=31):  # business hour of a day in December, as UTC text
        return f"2026-12-{day - (hour < 8):02d}T{(hour - 8) % 24:02d}:00:00"

    stays = [("1", at(3, 29), None, None), ("1", at(5), at(6), at(7)), ("1", at(9, 30), at(10, 30), at(11, 30)), ("2", at(1, 30), None, at(2, 30))]
    feed = feed_from(spark, [("tms", "order_org_bound", {"id": str(i), "org_id": o, "inbound_time": a, "sort_time": s, "outbound_time": b, "is_deleted": "0"})
                             for i, (o, a, s, b) in enumerate(stays)])
    got = {(r.org_id, r.hour): (r.inbound, r.outbound, r.standing, r.unsorted) for r in hub_backlog(feed).collect()}
    assert len(got) == 48 and got[1, 4] == (0, 0, 1, 1) and got[1, 5] == (1, 0, 2, 2) and got[1, 6] == (0, 0, 2, 1)
    assert got[1, 7] == (0, 1, 1, 1) and all(got[2, h] == (0, 0, 0, 0) for h in range(24))
    assert hub_backlog(feed).where("org_id = 1 and hour = 8").select(F.date_format("oldest_inbound", "dd HH")).first()[0] == "28 19"


def test_recommendations_are_the_same_in_small_blocks(spark, monkeypatch):
    """Made-up purchases; the sums for each customer and SKU never reach a shuffle."""
    bought = spark.range(600).selectExpr("id % 40 as user_id", "(id * id + id div 40) % 31 as sku_id").distinct()
    whole = {tuple(r) for r in recommend(bought, 3).collect()}
    basket, buyers = {}, {}
    for r in bought.collect():
        basket.setdefault(r.user_id, set()).add(r.sku_id)
        buyers.setdefault(r.sku_id, set()).add(r.user_id)
    want = set()
    for user, own in basket.items():
        scores = {b: round(sum(len(buyers[a] & buyers[b]) / (len(buyers[a]) * len(buyers[b])) ** 0.5 for a in own), 6)
                  for b in buyers if b not in own}
        best = sorted((-s, b) for b, s in scores.items() if s > 0)[:3]
        want |= {(user, b, n, -s) for n, (s, b) in enumerate(best, 1)}
    assert whole == want and want
    for name, size in (("PURCHASES", 100), ("SIMILARITIES", 150), ("CELLS", 50)):
        monkeypatch.setattr(recommendations, name, size)
    assert {tuple(r) for r in recommend(bought, 3).collect()} == want
    assert recommend(bought.limit(0)).count() == 0
