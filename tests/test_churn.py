"""Churn forecast, survival, the experiment read-out and cohort revenue against results worked out in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from math import log, sqrt
from statistics import covariance, fmean, variance

import pytest
from plain_results import DAY, Log, monday
from shop_data import data_root

from shoplytics.operators import churn
from shoplytics.plans import jobs

SPAN = 28 * DAY


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = f"{data_root()}/{request.param}"
    return folder, Log(folder)


def active_dates(log_, k):
    """Active dates per user in the k-th latest span."""
    last = max(t for events in log_.by_user.values() for t, *_ in events)
    inside = (lambda t: t >= last - SPAN) if k == 0 else (lambda t: last - (k + 1) * SPAN <= t < last - k * SPAN)
    found = {user: {t.date() for t, *_ in events if inside(t)} for user, events in log_.by_user.items()}
    return {user: len(dates) for user, dates in found.items() if dates}


def roc_area(scores, churned):
    lost, stayed = ([s for s, c in zip(scores, churned, strict=True) if c == kind] for kind in (True, False))
    counts = Counter(stayed)
    return sum(sum(n * ((a > b) + (a == b) / 2) for b, n in counts.items()) for a in lost) / (len(lost) * len(stayed))


def test_churn_forecast(spark, case):
    folder, log_ = case
    latest, before = active_dates(log_, 0), active_dates(log_, 1)
    forecast = churn.churn_forecast(jobs.events_of(spark, folder))
    rows = forecast.users.collect()
    current = {r.user_id: r for r in rows if r.snapshot == "current"}
    holdout = {r.user_id: r for r in rows if r.snapshot == "holdout"}
    assert current.keys() == latest.keys() and holdout.keys() == before.keys() and len(rows) == len(latest) + len(before)
    assert all(r.churned is None and 0 <= r.churn_probability <= 1 for r in current.values())
    assert all(r.churned == (user not in latest) for user, r in holdout.items())
    churned, p = [r.churned for r in holdout.values()], [r.churn_probability for r in holdout.values()]
    quality = forecast.quality.first()
    loss = -fmean(log(x if c else 1 - x) for x, c in zip(p, churned, strict=True))
    assert (quality.users, quality.churned) == (len(p), sum(churned)) and quality.log_loss == pytest.approx(loss)
    if 0 < sum(churned) < len(churned):
        assert quality.roc_area == pytest.approx(roc_area(p, churned))
    if sum(churned) >= 100:
        assert quality.log_loss < quality.share_log_loss
        assert quality.roc_area >= roc_area([-before[user] for user in holdout], churned) - 0.02


def test_forecast_without_history(spark):
    events = jobs.events_of(spark, f"{data_root()}/sf0.001")
    first = events.filter("event_time >= '2025-03-20'")
    assert {r.churn_probability for r in churn.churn_forecast(first).users.collect()} == {None}
    assert churn.churn_forecast(events.limit(0)).users.count() == 0


def test_reports_from_the_forecast(spark, case):
    folder, log_ = case
    clusters = jobs.churn_by_cluster(spark, folder).collect()
    assert sum(r.n_users for r in clusters) == len(active_dates(log_, 0))
    assert all(r.churn_probability == r.expected_churners / r.n_users and (r.cluster is None) == (r.segment is None) for r in clusters)
    assert [r.churn_probability for r in clusters] == sorted((r.churn_probability for r in clusters), reverse=True)
    last = max(t for events in log_.by_user.values() for t, *_ in events)
    spent = {u: sum(c for t, name, c in e if name == "purchase" and t >= last - SPAN) for u, e in log_.by_user.items()}
    targets = jobs.reengagement_targets(spark, folder).collect()
    assert {r.user_id for r in targets} == active_dates(log_, 0).keys() and len(targets) == len(active_dates(log_, 0))
    for r in targets:
        buyer = any(name == "purchase" for _, name, _ in log_.by_user[r.user_id])
        assert r.revenue_28d_cents == spent[r.user_id] and (r.rfm_segment is not None) == buyer
        assert r.revenue_at_risk_cents == r.churn_probability * r.revenue_28d_cents


def test_survival(spark, case):
    folder, log_ = case
    cut, ends = log_.last - SPAN, []
    for user, signup, _ in log_.users:
        if signup is not None and signup <= cut:
            last = max((t.date() for t, *_ in log_.by_user.get(user, ())), default=signup)
            ends.append(((min(max(last, signup), cut) - signup).days // 7, last > cut))
    expected, stays = [], 1.0
    for week in range(max(w for w, _ in ends) + 1):
        at_risk = sum(w >= week for w, _ in ends)
        lost, censored = ends.count((week, False)), ends.count((week, True))
        stays *= 1 - lost / at_risk
        expected.append((week, at_risk, lost, censored, pytest.approx(lost / at_risk), pytest.approx(stays)))
    assert [tuple(r) for r in jobs.retention_survival(spark, folder).collect()] == expected


def test_experiment(spark, case):
    folder, log_ = case
    before, during = active_dates(log_, 1), active_dates(log_, 0)
    x, y = list(before.values()), [during.get(user, 0) for user in before]
    theta = covariance(x, y) / variance(x)
    z = [b - theta * (a - fmean(x)) for a, b in zip(x, y, strict=True)]
    arms = [[k for k, user in enumerate(before) if user % 2 == odd] for odd in (1, 0)]

    def read(values):
        treatment, control = ([values[k] for k in arm] for arm in arms)
        return fmean(treatment) - fmean(control), sqrt(variance(treatment) / len(treatment) + variance(control) / len(control))

    expected = (len(arms[0]), len(arms[1]), *read(y), *read(z), 1 - variance(z) / variance(y))
    assert tuple(jobs.retention_experiment_cuped(spark, folder).first()) == pytest.approx(expected)


def test_cohort_revenue(spark, case):
    folder, log_ = case
    spent = defaultdict(int)
    for user, signup, _ in log_.users:
        for time, name, cents in log_.by_user.get(user, ()) if signup else ():
            if name == "purchase":
                spent[monday(signup), (monday(time.date()) - monday(signup)).days // 7] += cents
    rows = jobs.cohort_revenue_curve(spark, folder).collect()
    cells = jobs.retention_weekly_censored(spark, folder).collect()
    assert [(r.cohort_week, r.week_offset, r.cohort_size) for r in rows] == [(c.cohort_week, c.week_offset, c.cohort_size) for c in cells]
    for r in rows:
        total = sum(spent[r.cohort_week, k] for k in range(r.week_offset + 1))
        assert (r.revenue_cents, r.cumulative_revenue_cents) == (spent[r.cohort_week, r.week_offset], total)
        assert r.revenue_per_account_cents == total / r.cohort_size
    assert isinstance(rows[0].cohort_week, dt.date)
