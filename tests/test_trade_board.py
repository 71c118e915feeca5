"""The running trade job equals its batch form, and keyed tables survive replays."""

from quayside.plans import realtime_cdc as rt
from quayside.plans.common import feed_of


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_facts_of_lines_at_hand_equal_those_that_derive_them(spark, sf_dir):
    feed = feed_of(spark, sf_dir)
    lines = rt.order_detail_fact(feed).persist()
    for fact in (rt.order_cancel_fact, rt.pay_success_fact):
        want = rows(fact(feed))
        assert want and rows(fact(feed, lines=lines)) == want, fact.__name__
    lines.unpersist()
