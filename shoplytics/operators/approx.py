"""Approximate distinct counts for logs too large to count exactly.

Each group keeps a mergeable HyperLogLog sketch (Apache DataSketches, through
Spark's ``hll_sketch_agg``); sketches of single dates are unioned into any
coarser window (seven trailing dates, a cohort week) without rescanning the
events. With ``lg_k = 14`` (8 KB per sketch) the relative standard error is
about 0.8%, so a 5% bound is about six standard errors; small groups are
counted exactly by the sketch's list mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, event_date
from shoplytics.operators.north_star import report_dates
from shoplytics.operators.retention import signup_cohorts
from shoplytics.operators.activity import user_active_weeks

LG_K = 14


def daily_user_sketches(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """(activity_date, sketch) over all kept events."""
    return events.groupBy(event_date().alias("activity_date")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )


def approx_dau(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct users per event date."""
    return (
        daily_user_sketches(events, lg_k)
        .select("activity_date", F.hll_sketch_estimate("sketch").cast("double").alias("est_dau"))
        .orderBy("activity_date")
    )


def approx_wpau_daily(events: DataFrame, days: int = 7, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct buyers in the trailing ``days`` dates per report date:
    one buyer sketch per purchase date, unioned over the dates each report
    date covers."""
    per_date = (
        events.filter(F.col("event_name") == PURCHASE)
        .groupBy(event_date().alias("d"))
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )
    covered = per_date.select(
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("report_date"), "sketch"
    )
    unioned = covered.groupBy("report_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("est_wpau")
    )
    return (
        report_dates(events)
        .join(unioned, "report_date", "left")
        .select("report_date", F.coalesce("est_wpau", F.lit(0.0)).alias("est_wpau"))
        .orderBy("report_date")
    )


def approx_retention_weekly(events: DataFrame, users: DataFrame, weeks: int = 12, lg_k: int = LG_K) -> DataFrame:
    """Cohort retention cells with sketched active-user counts; cohort sizes exact."""
    cohorts = signup_cohorts(users)
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = user_active_weeks(events).join(cohorts, "user_id", "inner").filter(
        (F.col("active_week") >= F.col("cohort_week"))
        & (F.col("active_week") < F.date_add(F.col("cohort_week"), 7 * weeks))
    )
    cells = active.groupBy(
        "cohort_week", (F.datediff("active_week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_active_users"))
    return (
        cells.join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "week_offset",
            "est_active_users",
            "cohort_size",
            (F.lit(100.0) * F.col("est_active_users") / F.col("cohort_size")).alias("est_retention_pct"),
        )
        .orderBy("cohort_week", "week_offset")
    )
