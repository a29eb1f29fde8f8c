"""Reports over the shared tables against results worked out in plain Python."""

from collections import Counter

import pytest
from plain_results import Log, monday, z_scores
from shop_data import data_root

from shoplytics.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = f"{data_root()}/{request.param}"
    return folder, Log(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def same_percent(got, part, whole):
    return got is None if not whole else abs(got - 100 * part / whole) < 0.00501


def converted(stages):
    """Viewers, and those whose next steps each came strictly after the one before."""
    pairs = [[s[k + 1] is not None and s[k] is not None and s[k + 1] > s[k] for k in (1, 2, 3)] for s in stages]
    return len(stages), *(sum(p[k] for p in pairs) for k in range(3))


def test_funnel(spark, case):
    folder, log = case
    stages = log.stages()
    assert sorted(rows(jobs.funnel_user_stages(spark, folder)), key=str) == sorted(stages, key=str)
    viewed, carted, checkout, bought = converted(stages)
    overall = rows(jobs.funnel_overall(spark, folder))[0]
    assert overall[:4] == (viewed, carted, checkout, bought)
    assert same_percent(overall[4], carted, viewed) and same_percent(overall[6], bought, checkout)
    weekly = {r[0]: r[1:5] for r in rows(jobs.funnel_weekly_trend(spark, folder))}
    assert weekly == {w: converted([s for s in stages if monday(s[1].date()) == w]) for w in {monday(s[1].date()) for s in stages}}
    device = {user: d for user, _, d in log.users}
    for name, viewers, to_cart, *_ in rows(jobs.funnel_by_device(spark, folder)):
        own = converted([s for s in stages if s[0] in device and device[s[0]] == name])
        assert viewers == own[0] and same_percent(to_cart, own[1], own[0])


def test_retention(spark, case):
    folder, log = case
    expected = log.retention()
    got = rows(jobs.retention_weekly(spark, folder))
    assert {(r[0], r[1]): (r[3], r[4]) for r in got} == expected
    assert all(same_percent(r[2], r[3], r[4]) for r in got)
    assert rows(jobs.retention_stream(spark, folder)) == got
    by_device = log.retention(lambda signup, device: (device, monday(signup)))
    counts = Counter(tuple(sorted((v[0], v[1]))) for v in by_device.values())
    got = jobs.retention_by_device(spark, folder).collect()
    assert Counter(tuple(sorted((r.active_users, r.cohort_size))) for r in got) == counts


def test_weekly_buyers(spark, case):
    folder, log = case
    expected = log.buyers()
    assert rows(jobs.wpau_revenue_weighted_daily(spark, folder)) == expected
    series = [r[:2] for r in expected]
    assert rows(jobs.wpau_daily(spark, folder)) == series
    assert rows(jobs.wpau_stream(spark, folder)) == series
    assert rows(jobs.wpau_recent(spark, folder)) == series[-14:]


def test_latest_weeks(spark, case):
    folder, log = case
    for k, (wau, buyers, new, carts, paid) in zip(("this_week", "prev_week"), log.weeks(), strict=True):
        split = {r.period: r for r in jobs.wpau_decomposition(spark, folder).collect()}[k]
        assert (split.wau, split.wpau) == (wau, buyers) and same_percent(split[3], buyers, wau)
        assert {r.period: tuple(r)[1:] for r in jobs.wau_new_returning(spark, folder).collect()}[k] == (wau, new, wau - new)
        levers = {r.period: tuple(r)[1:4] for r in jobs.conversion_drivers(spark, folder).collect()}[k]
        assert levers == (wau, carts, paid)


def test_engagement(spark, case):
    folder, log = case
    features = log.features()
    assert sorted(rows(jobs.engagement_features(spark, folder))) == sorted(features)
    scaled = z_scores(features)
    for r in jobs.standardize_features(spark, folder).collect():
        own = [r[f"{name}_z"] for name in ("views_28d", "active_days_28d", "purchase_count", "revenue_cents")]
        assert own == pytest.approx(scaled[r.user_id], abs=1e-6)
    for job, days in ((jobs.power_user_curve, 28), (jobs.power_user_curve_l7, 7)):
        curve = rows(job(spark, folder))
        assert {r[0]: r[1] for r in curve} == log.active_dates(days)
        assert all(same_percent(r[2], r[1], sum(x[1] for x in curve)) for r in curve)
