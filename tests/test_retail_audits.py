"""Order money and user retention on small tables made up for these tests."""

from decimal import Decimal

from quayside.functions.time import day_start_ms
from quayside.plans import retail_audits as audits
from quayside.plans import retail_facts as facts
from quayside.plans.common import DEFAULT_RUN_DAY, feed_of
from quayside.sources.app_logs import log_records
from quayside.sources.cdc import ENVELOPE, Feed

DAY = "2026-12-31"


def feed_with(spark, tables):
    rows = [("r", None, {k: None if v is None else str(v) for k, v in image.items()}, {"db": "shop", "table": table},
             day_start_ms(DAY), n)
            for n, (table, image) in enumerate((t, i) for t, images in tables.items() for i in images)]
    names = ["op", "before", "after", "source", "ts_ms", "msg_offset"]
    changes = spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in ENVELOPE) for r in rows], ENVELOPE)
    return Feed(spark, "", changes.selectExpr("*", "source['db'] as db", "source['table'] as table_name"))


def test_issues_of_orders(spark):
    feed = feed_with(spark, {
        "order_info": [{"id": 1, "order_status": "1002", "total_amount": "10.00"},
                       {"id": 2, "order_status": "1001", "total_amount": "7.00"},
                       {"id": 3, "order_status": "1004", "total_amount": None}],
        "order_detail": [{"id": 1, "order_id": 1, "split_total_amount": "4"}, {"id": 2, "order_id": 1, "split_total_amount": "6"},
                         {"id": 3, "order_id": 2, "split_total_amount": "8"}, {"id": 4, "order_id": None, "split_total_amount": "1"}],
        "payment_info": [{"id": 1, "order_id": 1, "payment_status": "1602", "total_amount": "10"},
                         {"id": 2, "order_id": 2, "payment_status": "1602", "total_amount": "5"},
                         {"id": 3, "order_id": 3, "payment_status": "1601", "total_amount": "5"}],
        "refund_payment": [{"id": 1, "order_id": 9, "refund_status": "1602", "total_amount": "3"}]})
    got = {r.order_id: (r.net_amount, r.issues) for r in audits.order_reconciliation(feed, DAY).collect()}
    assert got == {1: (Decimal("10.00"), []), 2: (Decimal("5.00"), ["lines", "payment", "status"]),
                   3: (Decimal("0.00"), ["lines", "status"]), 9: (Decimal("-3.00"), ["no_order", "refund"])}


def test_retention_equals_a_count_by_hand(spark, sf_dir):
    feed, records = feed_of(spark, sf_dir), log_records(spark, sf_dir)
    registered = feed.shop("user_info", DEFAULT_RUN_DAY).selectExpr(
        "id", "to_date(timestamp_millis(cast(create_time as bigint) + 28800000)) as day").collect()
    seen = {(r.user_id, r.ds) for r in facts.logins(records, "2026-12-01", DEFAULT_RUN_DAY).select("user_id", "ds").collect()}
    rows = audits.user_retention(feed, records, DEFAULT_RUN_DAY).collect()
    assert rows
    for r in rows:
        new = [u.id for u in registered if u.day == r.create_date]
        back = [u for u in new if any(u == s and (d - r.create_date).days == r.retention_day for s, d in seen)]
        assert (r.new_user_count, r.retention_count) == (len(new), len(back))
    assert len(rows) == sum((r.dt - d).days for d in {r.create_date for r in rows})
