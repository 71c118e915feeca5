import pytest

from quayside.plans import retail_dims as dims
from quayside.plans import retail_facts as facts
from tests.compare import assert_same

CASES = [
    (facts.fact_order_detail_from, facts.FACT_ORDER_DETAIL_SQL),
    (facts.fact_cart_add_from, facts.FACT_CART_ADD_SQL),
    (facts.fact_favor_add_from, facts.FACT_FAVOR_ADD_SQL),
    (facts.fact_coupon_used_from, facts.FACT_COUPON_USED_SQL),
    (facts.fact_cart_snapshot_from, facts.FACT_CART_SNAPSHOT_SQL),
    (facts.fact_pay_success_from, facts.FACT_PAY_SUCCESS_SQL),
    (dims.dim_province_from, dims.DIM_PROVINCE_SQL),
    (dims.dim_promotion_refer_from, dims.DIM_PROMOTION_REFER_SQL),
    (dims.dim_activity_from, dims.DIM_ACTIVITY_SQL),
    (dims.dim_user_zip_from, dims.DIM_USER_ZIP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), base, sql)


LOG_CASES = [
    (facts.page_view_log_from, facts.PAGE_VIEW_LOG_SQL),
    (facts.fact_user_login_from, facts.FACT_USER_LOGIN_SQL),
]


@pytest.mark.parametrize("fn,sql", LOG_CASES, ids=[c[0].__name__ for c in LOG_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_facts_match_sql(spark, data_root, folder, fn, sql):
    base = f"{data_root}/{folder}"
    assert_same(fn(spark, base), base, sql)


def test_summaries_match_sql(spark, data_root):
    from quayside.plans import retail_summaries as sums
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        for fn, sql in ((sums.user_order_1d_from, sums.USER_ORDER_1D_SQL),
                        (sums.session_page_view_1d_from, sums.SESSION_PAGE_VIEW_1D_SQL),
                        (sums.visitor_page_view_1d_from, sums.VISITOR_PAGE_VIEW_1D_SQL)):
            assert_same(fn(spark, base), base, sql)
