"""Customer lifetime value from a BG/NBD ("buy till you die") model.

Per purchaser, with purchase days as transaction periods: ``frequency`` x is the
number of repeat purchase days, ``recency`` t_x the days from the first to the
last purchase day, and ``tenure`` T the days from the first purchase to the
anchor date. The four model parameters (r, α, a, b) are fitted by maximum
likelihood. Purchasers are first reduced to distinct (x, t_x, T) triples with
counts; every step of the optimizer sums their likelihood in one Spark job, and
only one row per partition reaches the driver. Expected purchases over a horizon
are the model's conditional expectation, integrated over the dropout probability.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, date_literal, event_date
from shoplytics.functions.workspace import materialize
from shoplytics.operators.anchor import anchor_date

PARAMS = ("r", "alpha", "a", "b")
TRIPLE = ("frequency", "recency_days", "tenure_days")
# Log-parameters are kept within ±BOUND, i.e. parameters within e^±12.
BOUND = 12.0
# Nodes of the integral over the dropout probability.
NODES = np.linspace(-10, 10, 801)


@dataclass(frozen=True)
class BgNbdFit:
    r: float
    alpha: float
    a: float
    b: float
    log_likelihood: float
    iterations: int

    @property
    def at_bound(self) -> list[str]:
        """Parameters that ended on the edge of the allowed range, where the data do not determine them."""
        return [name for name in PARAMS if abs(math.log(getattr(self, name))) > BOUND - 1e-6]

    def as_dict(self) -> dict:
        return {"r": self.r, "alpha": self.alpha, "a": self.a, "b": self.b, "log_likelihood": self.log_likelihood}


def purchase_history(events: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per purchaser: frequency x, recency t_x, tenure T (days) and average order value."""
    today = anchor_date(events) if as_of is None else as_of
    buys = events.filter(F.col("event_name") == PURCHASE)
    per_day = buys.groupBy("user_id", event_date().alias("d")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue_cents").alias("cents")
    )
    per_user = per_day.groupBy("user_id").agg(
        F.min("d").alias("first"),
        F.max("d").alias("last"),
        F.count(F.lit(1)).alias("days"),
        F.sum("orders").alias("orders"),
        F.sum("cents").alias("cents"),
    )
    anchor = date_literal(today) if today is not None else F.lit(None).cast("date")
    return per_user.select(
        "user_id",
        (F.col("days") - 1).cast("long").alias("frequency"),
        F.datediff("last", "first").cast("long").alias("recency_days"),
        F.datediff(anchor, "first").cast("long").alias("tenure_days"),
        (F.col("cents").cast("double") / F.col("orders")).alias("avg_order_cents"),
    )


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """ln Γ(z) for z > 0: Stirling's series at z + 7, shifted back; the absolute error is below 1e-10."""
    w = z + 7.0
    product = z.copy()
    for i in range(1, 7):
        product = product * (z + i)
    series = (w - 0.5) * np.log(w) - w + 0.5 * math.log(2 * math.pi) + 1 / (12 * w) - 1 / (360 * w**3)
    series = series + 1 / (1260 * w**5) - 1 / (1680 * w**7)
    return series - np.log(product)


def _log_rising(c: float, x: np.ndarray) -> np.ndarray:
    """ln Γ(c + x) − ln Γ(c), zero when x = 0."""
    return np.where(x > 0, _log_gamma(c + x) - _log_gamma(np.full_like(x, c)), 0.0)


def _log_likelihood(x: np.ndarray, tx: np.ndarray, t: np.ndarray, point: np.ndarray) -> np.ndarray:
    r, alpha, a, b = point
    with np.errstate(all="ignore"):
        a1 = _log_rising(r, x) + r * math.log(alpha)
        a2 = _log_rising(b, x) - _log_rising(a + b, x)
        a3 = -(r + x) * np.log(alpha + t)
        a4 = math.log(a) - np.log(b + x - 1) - (r + x) * np.log(alpha + tx)
        return a1 + a2 + np.where(x > 0, np.logaddexp(a3, a4), a3)


def total_log_likelihood(triples: DataFrame, points: list[np.ndarray]) -> np.ndarray:
    """Total log-likelihood of ``triples`` (with counts ``n``) at each parameter point, in one job."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(points))
        for batch in batches:
            x, tx, t, n = (batch[c].to_numpy(float) for c in (*TRIPLE, "n"))
            totals += [np.sum(n * _log_likelihood(x, tx, t, point)) for point in points]
        yield pd.DataFrame({"totals": [totals]})

    parts = triples.select(*TRIPLE, "n").mapInPandas(add_up, "totals array<double>").collect()
    totals = np.sum([row.totals for row in parts], axis=0)
    return np.where(np.isfinite(totals), totals, -np.inf)


def _derivative_points(theta: np.ndarray, h: float) -> list[np.ndarray]:
    """Centre, ±h along each axis and the four corners of each axis pair."""
    pts = [theta.copy()]
    for i in range(4):
        for sgn in (1, -1):
            e = theta.copy()
            e[i] += sgn * h
            pts.append(e)
    for i in range(4):
        for j in range(i + 1, 4):
            for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                e = theta.copy()
                e[i] += si * h
                e[j] += sj * h
                pts.append(e)
    return pts


def _derivatives(vals: np.ndarray, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = vals[0]
    g, hess = np.zeros(4), np.zeros((4, 4))
    for i in range(4):
        fp, fm = vals[1 + 2 * i], vals[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        hess[i, i] = (fp - 2 * f0 + fm) / (h * h)
    k = 9
    for i in range(4):
        for j in range(i + 1, 4):
            fpp, fpm, fmp, fmm = vals[k : k + 4]
            hess[i, j] = hess[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
            k += 4
    return f0, g, hess


def fit_bgnbd(history: DataFrame, max_iter: int = 40, tol: float = 1e-9) -> BgNbdFit:
    """Maximum-likelihood BG/NBD parameters: damped Newton steps on the
    log-parameters with finite-difference derivatives.

    The likelihood depends on purchasers only through the distinct
    (x, t_x, T) triples and their counts, whose number is bounded by the
    calendar span, not by the number of purchasers. Each step is two Spark jobs
    over the triples: the 33-point gradient and Hessian stencil, then a batch of
    step lengths."""
    triples = materialize(history.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("n")))
    n_total, days = triples.agg(F.sum("n"), F.sum(F.col("n") * F.col("tenure_days"))).first()
    if not n_total:
        return BgNbdFit(float("nan"), float("nan"), float("nan"), float("nan"), float("nan"), 0)
    mean_tenure = max(1.0, float(days) / n_total)

    def objective(thetas: list[np.ndarray]) -> np.ndarray:
        return -total_log_likelihood(triples, [np.exp(t) for t in thetas]) / n_total

    # Start at r = a = b = 1 with the time scale at the mean tenure; steps are
    # capped and parameters kept within e^±12 so a flat start cannot diverge.
    theta, h, it = np.array([0.0, math.log(mean_tenure), 0.0, 0.0]), 1e-4, 0
    f = float(objective([theta])[0])
    for it in range(1, max_iter + 1):
        f0, g, hess = _derivatives(objective(_derivative_points(theta, h)), h)
        # Parameters pinned at a bound with the gradient pushing outward stay
        # fixed (projected Newton); the step is solved on the others.
        pinned = ((theta >= BOUND - 1e-9) & (g < 0)) | ((theta <= -BOUND + 1e-9) & (g > 0))
        free = ~pinned
        direction = np.zeros(4)
        if free.any():
            hf, gf = hess[np.ix_(free, free)], g[free]
            lowest = float(np.linalg.eigvalsh(hf).min())
            damp = 0.0 if lowest > 1e-8 else 1e-6 - lowest
            direction[free] = -np.linalg.solve(hf + damp * np.eye(int(free.sum())), gf)
        longest = float(np.max(np.abs(direction)))
        if longest == 0.0:
            break
        if longest > 2.0:
            direction *= 2.0 / longest
        steps = [0.5**k for k in range(12)]
        candidates = [np.clip(theta + s * direction, -BOUND, BOUND) for s in steps]
        trial = objective(candidates)
        ok = [
            k
            for k, v in enumerate(trial)
            if np.isfinite(v) and v <= f0 + 1e-4 * (g @ (candidates[k] - theta))
        ]
        if not ok:
            break
        theta = candidates[ok[0]]
        new_f = float(trial[ok[0]])
        done = abs(f0 - new_f) <= tol * max(1.0, abs(f0))
        f = new_f
        if done:
            break
    r, alpha, a, b = (float(v) for v in np.exp(theta))
    return BgNbdFit(r, alpha, a, b, float(-f * n_total), it)


def purchases_if_alive(x: np.ndarray, t: np.ndarray, fit: BgNbdFit, horizon_days: float) -> np.ndarray:
    """Expected purchase days in the horizon of buyers with ``x`` repeats and tenure ``t`` who are still active.

    Given the dropout probability p, that is (1 − (1 + p·h)^−(r + x)) / p with h = horizon / (α + T); p follows
    a Beta(a, b + x) distribution. The integral runs over the log-odds of p, spread around their mode.
    """
    pairs, place = np.unique(np.column_stack([x, t]), axis=0, return_inverse=True)
    expected = np.empty(len(pairs))
    for repeats in np.unique(pairs[:, 0]):
        chosen = pairs[:, 0] == repeats
        left, right = fit.a, fit.b + repeats
        odds = math.log(left / right) + math.sqrt(1 / left + 1 / right) * np.sinh(NODES)
        log_p = -np.logaddexp(0, -odds)
        log_weight = left * log_p - right * np.logaddexp(0, odds)
        weight = np.exp(log_weight - log_weight.max()) * np.cosh(NODES)
        p = np.maximum(np.exp(log_p), 1e-200)
        h = horizon_days / (fit.alpha + pairs[chosen, 1])
        bought = -np.expm1(-(fit.r + repeats) * np.log1p(np.outer(h, p))) / p
        expected[chosen] = bought @ weight / weight.sum()
    return expected[place.reshape(-1)]


def predict_purchases(history: DataFrame, fit: BgNbdFit, horizon_days: int) -> DataFrame:
    """``history`` plus ``p_alive`` and ``expected_purchases`` (purchase days in
    the next ``horizon_days``) under fitted BG/NBD parameters."""

    @F.pandas_udf("double")
    def if_alive(frequency: pd.Series, tenure: pd.Series) -> pd.Series:
        return pd.Series(purchases_if_alive(frequency.to_numpy(float), tenure.to_numpy(float), fit, horizon_days))

    r, alpha, a, b = (F.lit(v) for v in (fit.r, fit.alpha, fit.a, fit.b))
    x, tx, t = (F.col(c).cast("double") for c in TRIPLE)
    death = F.when(F.col("frequency") > 0, a / (b + x - 1) * F.pow((alpha + t) / (alpha + tx), r + x)).otherwise(0.0)
    return history.withColumn("p_alive", F.lit(1.0) / (F.lit(1.0) + death)).withColumn(
        "expected_purchases", F.col("p_alive") * if_alive("frequency", "tenure_days")
    )


def clv_bgnbd(events: DataFrame, horizon_days: int = 90, as_of: dt.date | None = None) -> DataFrame:
    """Per purchaser: BG/NBD probability of being active, expected purchase days
    in the next ``horizon_days`` and lifetime value at their average order value.
    ``at_bound`` names the parameters that the data leave open and that ended on the edge of their range. The
    fitted parameters are kept in the metadata of ``clv_cents``."""
    history = purchase_history(events, as_of)
    fit = fit_bgnbd(history)
    if math.isnan(fit.r):
        return history.select(
            "user_id", "frequency", "recency_days", "tenure_days", "avg_order_cents",
            *[F.lit(None).cast("double").alias(c) for c in ("p_alive", "expected_purchases", "clv_cents")],
            F.lit(None).cast("array<string>").alias("at_bound"),
        )
    predicted = predict_purchases(history, fit, horizon_days)
    meta = {"bgnbd": json.dumps({**fit.as_dict(), "horizon_days": horizon_days})}
    return predicted.select(
        "user_id",
        "frequency",
        "recency_days",
        "tenure_days",
        "avg_order_cents",
        "p_alive",
        "expected_purchases",
        (F.col("expected_purchases") * F.col("avg_order_cents")).alias("clv_cents", metadata=meta),
        F.lit(fit.at_bound).cast("array<string>").alias("at_bound"),
    )


def clv_holdout_accuracy(events: DataFrame, holdout_days: int = 28, max_bucket: int = 7) -> DataFrame:
    """Held-out check of the BG/NBD purchase forecast.

    The model is fitted on events before the last ``holdout_days`` dates (the
    calibration period) and predicts each calibration purchaser's purchase days
    in the holdout; the actual purchase days there are counted. One row per
    calibration frequency (repeat purchase days, capped at ``max_bucket``):
    purchasers, mean predicted and mean actual purchase days.
    """
    today = anchor_date(events)
    if today is None:
        return events.sparkSession.createDataFrame(
            [], "frequency_bucket int, users long, predicted_mean double, actual_mean double"
        )
    cutoff = today - dt.timedelta(days=holdout_days - 1)
    calibration = events.filter(event_date() < date_literal(cutoff))
    history = purchase_history(calibration, as_of=cutoff - dt.timedelta(days=1))
    fit = fit_bgnbd(history)
    actual = (
        events.filter((F.col("event_name") == PURCHASE) & (event_date() >= date_literal(cutoff)))
        .select("user_id", event_date().alias("d"))
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    if math.isnan(fit.r):
        predicted = history.withColumn("expected_purchases", F.lit(None).cast("double"))
    else:
        predicted = predict_purchases(history, fit, holdout_days)
    joined = predicted.join(actual, "user_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    return (
        joined.groupBy(F.least(F.col("frequency"), F.lit(max_bucket)).cast("int").alias("frequency_bucket"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg("expected_purchases").alias("predicted_mean"),
            F.avg(F.col("actual").cast("double")).alias("actual_mean"),
        )
        .orderBy("frequency_bucket")
    )
