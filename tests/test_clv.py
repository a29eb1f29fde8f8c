"""BG/NBD lifetime value: the log-likelihood against its formula, the fitted point against
its neighbours, and the expected purchases against the closed form."""

import math

import numpy as np
import pytest
from shop_data import data_root

from shoplytics.operators import clv
from shoplytics.plans import jobs


def brute_force_ll(rows, r, alpha, a, b):
    total = 0.0
    for x, tx, t, n in rows:
        a1 = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        a2 = math.lgamma(a + b) + math.lgamma(b + x) - math.lgamma(b) - math.lgamma(a + b + x)
        a3 = -(r + x) * math.log(alpha + t)
        if x > 0:
            a4 = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(alpha + tx)
            ll = a1 + a2 + math.log(math.exp(a3) + math.exp(a4))
        else:
            ll = a1 + a2 + a3
        total += n * ll
    return total


@pytest.fixture(scope="module")
def history(spark):
    return clv.purchase_history(jobs.events_of(spark, f"{data_root()}/sf0.01"))


def test_log_likelihood_matches_direct_formula(spark, history):
    triples = history.groupBy("frequency", "recency_days", "tenure_days").count().withColumnRenamed("count", "n")
    rows = [tuple(r) for r in triples.collect()]
    points = [np.array(p) for p in ([0.8, 30.0, 0.5, 2.0], [2.0, 45.0, 3.0, 10.0])]
    got = clv.total_log_likelihood(triples, points)
    for p, value in zip(points, got):
        assert value == pytest.approx(brute_force_ll(rows, *p), rel=1e-9)


def test_history_of_a_made_up_buyer(spark):
    import datetime as dt

    from shoplytics.sources.schemas import STORED_EVENT_SCHEMA

    def t(d, h=12):
        return dt.datetime(2025, 1, d, h)

    # Made-up purchases: three purchase days (two orders on the first), one view later.
    rows = [
        (1, "purchase", t(1), 1, 100),
        (1, "purchase", t(1, 13), 1, 300),
        (1, "purchase", t(5), 1, 200),
        (1, "purchase", t(8), 1, 400),
        (2, "view_product", t(11), 1, 0),
    ]
    h = clv.purchase_history(spark.createDataFrame(rows, STORED_EVENT_SCHEMA)).collect()
    assert [(r.user_id, r.frequency, r.recency_days, r.tenure_days, r.avg_order_cents) for r in h] == [(1, 2, 7, 10, 250.0)]


def test_fit_is_a_local_optimum(spark, history):
    fit = clv.fit_bgnbd(history)
    triples = history.groupBy("frequency", "recency_days", "tenure_days").count().withColumnRenamed("count", "n")
    rows = [tuple(r) for r in triples.collect()]
    best = brute_force_ll(rows, fit.r, fit.alpha, fit.a, fit.b)
    assert best == pytest.approx(fit.log_likelihood, rel=1e-9)
    base = np.array([fit.r, fit.alpha, fit.a, fit.b])
    for i in range(4):
        for f in (0.95, 1.05):
            p = base.copy()
            p[i] *= f
            assert brute_force_ll(rows, *p) <= best + 1e-6 * abs(best)


def test_clv_values_are_sane(spark):
    out = jobs.clv_bgnbd(spark, f"{data_root()}/sf0.01").collect()
    assert out and all(0.0 <= r.p_alive <= 1.0 and r.expected_purchases >= 0 for r in out)
    assert all(r.clv_cents == pytest.approx(r.expected_purchases * r.avg_order_cents) for r in out)


def test_holdout_forecast_beats_a_flat_guess(spark):
    rows = jobs.clv_holdout_accuracy(spark, f"{data_root()}/sf0.01").collect()
    assert [r.frequency_bucket for r in rows] == sorted(r.frequency_bucket for r in rows)
    users = sum(r.users for r in rows)
    predicted = sum(r.users * r.predicted_mean for r in rows)
    actual = sum(r.users * r.actual_mean for r in rows)
    assert abs(predicted / actual - 1) < 0.15
    flat = actual / users
    model_error = sum(r.users * (r.predicted_mean - r.actual_mean) ** 2 for r in rows)
    flat_error = sum(r.users * (flat - r.actual_mean) ** 2 for r in rows)
    assert model_error < flat_error


@pytest.mark.parametrize("alpha", [0.1, 0.3, 5.0, 38.0, 100.0])
@pytest.mark.parametrize("a, b", [(0.4, 2.5), (1.7, 3.0), (3.0, 160_000.0)])
def test_expected_purchases_match_the_converged_series(alpha, a, b):
    """The closed form has a hypergeometric series, summed here until its terms vanish."""
    r, horizon = 0.8, 90
    fit = clv.BgNbdFit(r, alpha, a, b, 0.0, 0)
    buyers = [(0, 0), (0, 80), (3, 10), (25, 60)]
    got = clv.purchases_if_alive(*np.array(buyers, float).T, fit, horizon)
    for (x, t), value in zip(buyers, got, strict=True):
        z = horizon / (alpha + t + horizon)
        term = total = 1.0
        j = 0
        while abs(term) > 1e-17 * abs(total) or j < 100:
            term *= (a + b - 1 - r + j) * (a - 1 + j) / ((a + b + x - 1 + j) * (j + 1)) * z
            total += term
            j += 1
        expected = (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (a - 1) * total)
        assert value == pytest.approx(expected, rel=1e-6)


def test_parameters_on_their_bound_are_named():
    assert clv.BgNbdFit(1.0, 30.0, 2.0, math.exp(clv.BOUND), 0.0, 5).at_bound == ["b"]
