"""Approximate jobs stay within their stated error of the exact jobs."""

import pytest
from shop_data import data_root

from shoplytics.plans import jobs


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_dau(spark, which):
    d = f"{data_root()}/{which}"
    exact = {r.activity_date: r.dau for r in jobs.daily_kpis(spark, d).collect()}
    est = {r.activity_date: r.est_dau for r in jobs.approx_dau(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_wpau(spark, which):
    d = f"{data_root()}/{which}"
    exact = {r.report_date: r.wpau for r in jobs.wpau_daily(spark, d).collect()}
    est = {r.report_date: r.est_wpau for r in jobs.approx_wpau_daily(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) and ((est[k] == 0) == (exact[k] == 0)) for k in exact)


def test_approx_retention(spark):
    d = f"{data_root()}/sf0.01"
    exact = {(r.cohort_week, r.week_offset): r for r in jobs.retention_weekly(spark, d).collect()}
    est = {(r.cohort_week, r.week_offset): r for r in jobs.approx_retention_weekly(spark, d).collect()}
    assert est.keys() == exact.keys()
    for k, r in exact.items():
        assert est[k].cohort_size == r.cohort_size
        assert _within(est[k].est_active_users, r.active_users)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_revenue_quantiles_rank_error(spark, which):
    d = f"{data_root()}/{which}"
    revenue = sorted(r.revenue_cents for r in jobs.user_revenue_deciles(spark, d).collect())
    n = len(revenue)
    cuts = jobs.approx_revenue_quantiles(spark, d).collect()
    assert [round(r.quantile, 1) for r in cuts] == [round(0.1 * i, 1) for i in range(1, 10)]
    values = [r.revenue_cents for r in cuts]
    assert values == sorted(values)
    for r in cuts:
        below = sum(1 for v in revenue if v < r.revenue_cents)
        at_or_below = sum(1 for v in revenue if v <= r.revenue_cents)
        assert below <= (r.quantile + 0.01) * n
        assert at_or_below >= (r.quantile - 0.01) * n
