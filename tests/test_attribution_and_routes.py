"""Order attribution, delivery by route and the ban list against plain versions."""

import math
from collections import defaultdict

from quayside.plans import realtime_cdc
from quayside.plans.attribution import order_attribution
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.plans.logistics_warehouse import parcel_milestones
from quayside.plans.parcel_routes import parcel_route_service
from quayside.sources.app_logs import log_records


def test_orders_get_the_latest_visit_before_them(spark, sf_dir):
    feed, records = feed_of(spark, sf_dir), log_records(spark, sf_dir)
    visits = defaultdict(list)
    for r in records.where("page is not null and common.uid is not null and ts is not null").collect():
        visits[r.common.uid].append(r)
    orders = feed.table("shop", "order_info").select("id", "user_id", "create_time").collect()
    want = {}
    for o in orders:
        at = int(o.create_time)
        near = [v for v in visits[o.user_id] if at - 7 * 86_400_000 <= v.ts <= at]
        last = max(near, key=lambda v: (v.ts, v.common.sid or "", v.page.page_id or ""), default=None)
        searches = [(v.ts, v.page["item"].strip().lower()) for v in near
                    if v.page.last_page_id == "search" and v.page.item_type == "keyword" and (v.page["item"] or "").strip()]
        want[int(o.id)] = ((last.common.sid, last.common.ch, last.page.page_id) if last else (None,) * 3) + (max(searches)[1] if searches else None,)
    got = {r.order_id: (r.session_id, r.channel, r.page_id, r.search_word) for r in order_attribution(feed, records).collect()}
    assert got == want and any(w[0] for w in want.values()) and any(w[3] for w in want.values())


def test_delivery_by_route(spark, sf_dir):
    feed = feed_of(spark, sf_dir)
    created = {int(r.id): r.t for r in feed.tms("order_info", DEFAULT_RUN_DAY).selectExpr("id", "unix_millis(to_timestamp(create_time)) t").collect()}
    routes, seen = defaultdict(list), set()
    for r in (parcel_milestones(feed, DEFAULT_RUN_DAY).where("milestone = 'delivered' and ds between '2026-12-02' and '2026-12-31'")
              .selectExpr("order_id", "sender_province_id s", "receiver_province_id r", "unix_millis(milestone_time) t", "unix_millis(estimate_arrive_time) e").collect()):
        if r.order_id not in seen:
            seen.add(r.order_id)
            routes[r.s, r.r].append(((r.t - created[r.order_id]) / 3_600_000, r.e is not None and r.t > r.e))
    found = parcel_route_service(feed).collect()
    assert len(found) == len(routes) > 0
    for r in found:
        hours = sorted(h for h, _ in routes[r.sender_province_id, r.receiver_province_id])
        late = sum(x for _, x in routes[r.sender_province_id, r.receiver_province_id])
        assert (r.parcels, r.late_parcels, r.late_rate) == (len(hours), late, late / len(hours))
        assert (r.median_hours, r.p90_hours) == tuple(hours[math.ceil(len(hours) * p) - 1] for p in (0.5, 0.9))


def test_ban_list(spark):
    # Made-up moderation results.
    rows = [("1", "P0", "bad", 5), ("1", "P0", "awful", 9), ("1", "P0", "bad", 3), ("1", "P1", "meh", 1), ("2", "P1", "meh", 1), (None, "P0", "bad", 1), ("3", "", "", 1)]
    moderated = spark.createDataFrame(rows, "user_id string, violation_grade string, violation_msg string, ts_ms long")
    assert [tuple(r) for r in realtime_cdc.comment_ban_list(moderated).collect()] == [(1, 3, 1, ["awful", "bad"], 3, 9)]
