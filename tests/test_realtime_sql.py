import pytest

from quayside.plans import realtime_cdc as rt
from tests.compare import assert_same

CASES = [
    (rt.cart_add_fact_from, rt.CART_ADD_FACT_SQL),
    (rt.comment_fact_from, rt.COMMENT_FACT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), base, sql)
