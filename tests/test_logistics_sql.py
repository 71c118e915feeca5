import pytest

from quayside.plans import logistics_warehouse as wh
from tests.compare import assert_same

CASES = [
    (wh.transport_finished_from, wh.TRANSPORT_FINISHED_SQL),
    (wh.hub_scans_from, wh.HUB_SCANS_SQL),
    (wh.dim_organ_from, wh.DIM_ORGAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), base, sql)
