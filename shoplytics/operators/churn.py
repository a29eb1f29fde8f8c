"""Forecast of which active users fall silent, and what follows from it.

A user who was active in a span of 28 days has churned when the next 28 days bring no event. The forecast learns from the
span before: how often users with the same activity came back. Activity is summed up in four small numbers per
user, so the model is fitted on counts per combination of them, a table that does not grow with the users.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE
from shoplytics.operators.activity import active_date_windows, trailing_window

SPAN_DAYS = 28
# Active dates in the span, those of its last week, days since the last one, and whether the user bought.
ACTIVITY = ["active", "recent", "silent", "bought"]


@dataclass
class ChurnForecast:
    """``users`` has the forecast per user; ``quality`` tells how well it did for the span whose outcome is known."""

    users: DataFrame
    quality: DataFrame


def span_activity(spans: DataFrame, k: int) -> DataFrame:
    """Users active in span ``k`` with their activity; ``churned`` if the next span has no event, null for the latest."""
    dates = F.col(f"dates_{k}")
    return spans.filter(dates.isNotNull()).select(
        "user_id",
        F.bit_count(dates).alias("active"),
        F.bit_count(dates.bitwiseAND(F.lit(127))).alias("recent"),
        F.bit_count(dates.bitwiseAND(-dates) - 1).alias("silent"),
        F.col(f"bought_{k}").cast("int").alias("bought"),
        (F.col(f"dates_{k - 1}").isNull() if k else F.lit(None).cast("boolean")).alias("churned"),
    )


def _inputs() -> list[Column]:
    active, recent, silent, bought = map(F.col, ACTIVITY)
    return [active.cast("double"), F.log(active), recent.cast("double"), silent.cast("double"), F.log1p(silent), bought.cast("double")]


def churn_probability(known: DataFrame) -> Column:
    """The probability to churn as a function of the activity, fitted by logistic regression on users whose outcome is ``known``.

    One more user of each outcome, spread over all combinations like the others, keeps probabilities off 0 and 1 when all
    users had the same outcome. Null when there is nobody to learn from.
    """
    counts = known.groupBy(*ACTIVITY).agg(F.count("*").alias("n"), F.count_if("churned").alias("lost"))
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return F.lit(None).cast("double")
    extra = F.col("n") / total
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("lost") + extra).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("lost") + extra).alias("weight")),
    )
    names = [f"x{k}" for k in range(len(_inputs()))]
    rows = counts.select(*[c.alias(n) for c, n in zip(_inputs(), names, strict=True)], F.inline(outcomes))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows)
    score = F.lit(float(model.intercept))
    for weight, value in zip(model.coefficients, _inputs(), strict=True):
        score += F.lit(float(weight)) * value
    return 1 / (1 + F.exp(-score))


def forecast_quality(holdout: DataFrame) -> DataFrame:
    """One row: users, churned users, log loss, log loss of giving everyone the true share, and ROC area.

    Exact, from counts per probability; users with equal activity share theirs, so there are few.
    """
    counts = holdout.groupBy("churn_probability").agg(F.count_if("churned").alias("lost"), F.count_if(~F.col("churned")).alias("stayed"))
    below = Window.orderBy("churn_probability").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("lost") * (F.coalesce(F.sum("stayed").over(below), F.lit(0)) + F.col("stayed") / 2)
    p = F.col("churn_probability")
    sums = counts.withColumn("pairs", pairs).agg(
        F.sum(F.col("lost") + F.col("stayed")).alias("users"),
        F.sum("lost").alias("churned"),
        F.sum(-F.col("lost") * F.log(p) - F.col("stayed") * F.log(1 - p)).alias("loss"),
        F.sum(F.when(p.isNotNull(), F.col("pairs"))).alias("pairs"),
    )
    share = F.try_divide(F.col("churned"), F.col("users"))
    other = F.col("users") - F.col("churned")
    return sums.select(
        "users",
        "churned",
        F.try_divide("loss", "users").alias("log_loss"),
        F.when((share > 0) & (share < 1), -share * F.log(share) - (1 - share) * F.log(1 - share)).alias("share_log_loss"),
        F.try_divide("pairs", F.col("churned") * other).alias("roc_area"),
    )


def churn_forecast(events: DataFrame, as_of: dt.datetime | None = None) -> ChurnForecast:
    """Forecast for users active in the latest span (``current``) and, from older events only, in the one before (``holdout``)."""
    spans = active_date_windows(events, 3, SPAN_DAYS, as_of)
    current, holdout, earlier = (span_activity(spans, k) for k in range(3))

    def forecast(users: DataFrame, known: DataFrame, name: str) -> DataFrame:
        return users.select("user_id", F.lit(name).alias("snapshot"), "churned", churn_probability(known).alias("churn_probability"))

    judged = forecast(holdout, earlier, "holdout")
    return ChurnForecast(forecast(current, holdout, "current").union(judged), forecast_quality(judged))


def churn_by_cluster(forecast: DataFrame, clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected churn of each engagement cluster; users without a cluster form a group of their own."""
    users = forecast.filter("snapshot = 'current'").join(clusters.select("user_id", "cluster"), "user_id", "left")
    return (
        users.groupBy("cluster")
        .agg(F.count("*").alias("n_users"), F.sum("churn_probability").alias("expected_churners"))
        .join(labels.select("cluster", "segment"), "cluster", "left")
        .withColumn("churn_probability", F.col("expected_churners") / F.col("n_users"))
        .select("cluster", "segment", "n_users", "expected_churners", "churn_probability")
        .orderBy(F.col("churn_probability").desc(), F.col("cluster").asc_nulls_last())
    )


def reengagement_targets(forecast: DataFrame, events: DataFrame, scores: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Users of the latest span by the revenue that their forecast churn puts at risk, with their RFM segment."""
    spent = (
        trailing_window(events, SPAN_DAYS, as_of)
        .filter(F.col("event_name") == PURCHASE)
        .groupBy("user_id")
        .agg(F.sum("revenue_cents").alias("cents"))
    )
    revenue = F.coalesce("cents", F.lit(0)).cast("long")
    return (
        forecast.filter("snapshot = 'current'")
        .join(spent, "user_id", "left")
        .join(scores.select("user_id", "rfm_segment"), "user_id", "left")
        .select(
            "user_id",
            "rfm_segment",
            "churn_probability",
            revenue.alias("revenue_28d_cents"),
            (F.col("churn_probability") * revenue).alias("revenue_at_risk_cents"),
        )
        .orderBy(F.col("revenue_at_risk_cents").desc_nulls_last(), F.col("churn_probability").desc_nulls_last(), "user_id")
    )
