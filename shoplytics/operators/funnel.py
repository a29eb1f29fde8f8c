"""First-view conversion funnel.

A user's attempt starts at their earliest product view; each later step counts
at its earliest time in the half-open window [first view, first view + 24 h),
each step on its own. A step converts when its time is strictly after that of
the step just before it, so counts can rise along the funnel.

Plan: one aggregation gives each user's first view; only cart, checkout and
purchase rows are joined to it, on the user and the date. A window touches few
dates, so the rows of a very active account are dealt over the tasks by date and
nearly all of them match nothing; the per-user minimums are partial-aggregated before
the final shuffle on ``user_id``. Dimension reports join the one-row-per-user
stages to the account table, never raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import STEP_NAMES, event_date, pct, week_start
from shoplytics.functions.workspace import materialize

STAGE_COLUMNS = ("viewed_at", "carted_at", "checkout_at", "purchased_at")
TIME_PERCENTS = (25, 50, 75, 90)
COMPARED_DEVICES = ("mobile", "desktop")


def first_view_stages(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[str] = STEP_NAMES,
    window: str = "24 hours",
) -> DataFrame:
    """Per combination of ``keys`` with a view: the first view and the earliest
    later-step times in its window. Keys must not be null."""
    view, *later_steps = steps
    named = events.select(*keys, "event_name", "event_time")
    first_view = named.filter(F.col("event_name") == view).groupBy(*keys).agg(F.min("event_time").alias("viewed_at"))
    later = named.filter(F.col("event_name").isin(later_steps)).withColumn("_date", event_date())
    window_end = F.col("viewed_at") + F.expr(f"INTERVAL {window}")
    dates = F.sequence(F.to_date("viewed_at"), F.to_date(window_end))
    joined = later.join(first_view.withColumn("_date", F.explode(dates)), [*keys, "_date"])
    t, name = F.col("event_time"), F.col("event_name")
    in_window = joined.filter((t >= F.col("viewed_at")) & (t < window_end))
    nothing = F.lit(None).cast("timestamp_ntz")
    columns = list(zip(STAGE_COLUMNS[1:], later_steps, strict=True))
    step_times = in_window.select(
        *keys, nothing.alias("viewed_at"), *[F.when(name == step, t).alias(column) for column, step in columns]
    )
    anchors = first_view.select(*keys, "viewed_at", *[nothing.alias(column) for column, _ in columns])
    return anchors.unionByName(step_times).groupBy(*keys).agg(*[F.min(c).alias(c) for c in STAGE_COLUMNS])


def funnel_user_stages(
    events: DataFrame, steps: Sequence[str] = STEP_NAMES, window: str = "24 hours"
) -> DataFrame:
    """Per viewer: first view and the earliest later-step times in its window.

    ``events`` are kept events (non-null user and time). ``steps`` are the four
    step names in funnel order; names compare exactly.
    """
    return first_view_stages(events, ["user_id"], steps, window)


def product_funnel(events: DataFrame, steps: Sequence[str] = STEP_NAMES, window: str = "24 hours") -> DataFrame:
    """Conversion per product: each user's first view of a product starts an
    attempt, and only later steps of that user on that same product count."""
    stages = first_view_stages(events.filter("product_id is not null"), ["user_id", "product_id"], steps, window)
    counts = stages.groupBy("product_id").agg(*_step_counts())
    return counts.select(
        "product_id", "viewed", "carted", "checkout", "purchased", *_step_rates(True)
    ).orderBy(F.col("viewed").desc(), "product_id")


def _step_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("viewed"),
        F.count_if(F.col("carted_at") > F.col("viewed_at")).alias("carted"),
        F.count_if(F.col("checkout_at") > F.col("carted_at")).alias("checkout"),
        F.count_if(F.col("purchased_at") > F.col("checkout_at")).alias("purchased"),
    ]


def _step_rates(with_total: bool) -> list[Column]:
    rates = [
        pct("carted", "viewed").alias("pct_view_to_cart"),
        pct("checkout", "carted").alias("pct_cart_to_checkout"),
        pct("purchased", "checkout").alias("pct_checkout_to_purchase"),
    ]
    if with_total:
        rates.append(pct("purchased", "viewed").alias("pct_view_to_purchase"))
    return rates


def funnel_overall(stages: DataFrame) -> DataFrame:
    """Step counts and step-to-step conversion of the funnel stages; one row."""
    counts = stages.agg(*_step_counts())
    return counts.select("viewed", "carted", "checkout", "purchased", *_step_rates(False))


def funnel_by_dimension(stages: DataFrame, users: DataFrame, dimension: str = "device") -> DataFrame:
    """Conversion per value of a user attribute; viewers missing from ``users``
    are left out and a null value is a group of its own."""
    joined = stages.join(users.select("user_id", dimension), "user_id", "inner")
    counts = joined.groupBy(dimension).agg(*_step_counts())
    return counts.select(dimension, "viewed", *_step_rates(True)).orderBy(
        F.col("viewed").desc(), F.col(dimension).asc_nulls_last()
    )


def funnel_weekly_trend(stages: DataFrame) -> DataFrame:
    """Funnel counts and rates per week (Monday start) of the first view."""
    counts = stages.groupBy(week_start(F.to_date("viewed_at")).alias("week_start")).agg(*_step_counts())
    return counts.select(
        "week_start", "viewed", "carted", "checkout", "purchased", *_step_rates(True)
    ).orderBy("week_start")


def funnel_by_signup_week(stages: DataFrame, users: DataFrame) -> DataFrame:
    """Funnel counts and rates per signup week (Monday start) of the viewer, to
    separate acquisition cohorts; viewers without a signup date are left out."""
    cohorts = users.filter(F.col("signup_date").isNotNull()).select(
        "user_id", week_start("signup_date").alias("cohort_week")
    )
    counts = stages.join(cohorts, "user_id", "inner").groupBy("cohort_week").agg(*_step_counts())
    return counts.select(
        "cohort_week", "viewed", "carted", "checkout", "purchased", *_step_rates(True)
    ).orderBy("cohort_week")


def funnel_time_to_purchase(stages: DataFrame, users: DataFrame) -> DataFrame:
    """Per device: how many viewers bought, and after how many minutes a quarter,
    half, three quarters and nine tenths of them had.

    The quantiles are exact times that occur. A first count per second (at most
    86,400 per device) tells in which second each one lies, and only the buyers of
    that second are ranked, so no task sorts all buyers of a device.
    """
    micros = F.expr("timestampdiff(MICROSECOND, viewed_at, purchased_at)")
    bought = F.when(F.col("purchased_at") > F.col("checkout_at"), micros)
    viewers = stages.join(users.select("user_id", "device"), "user_id").select("device", bought.alias("micros"))
    times = materialize(
        viewers.groupBy("device", "micros").agg(F.count("*").alias("n")).withColumn("second", F.expr("micros div 1000000"))
    )
    devices = times.groupBy("device").agg(F.coalesce(F.sum(F.when(F.col("micros").isNotNull(), F.col("n"))), F.lit(0)).alias("converters"))
    bought_times = times.filter("micros is not null")
    per_second = bought_times.groupBy("device", "second").agg(F.sum("n").alias("n"))
    whole, so_far = Window.partitionBy("device"), Window.partitionBy("device").orderBy("second")
    percents = F.explode(F.array(*[F.lit(p) for p in TIME_PERCENTS])).alias("percent")
    seconds = (
        per_second.withColumn("total", F.sum("n").over(whole))
        .withColumn("before", F.sum("n").over(so_far) - F.col("n"))
        .select(F.col("device").alias("device_"), F.col("second").alias("second_"), "n", "total", "before", percents)
        .withColumn("rank", F.expr("(percent * total + 99) div 100 - before"))
        .filter("rank > 0 and rank <= n")
        .drop("n")
    )
    same = F.col("device").eqNullSafe(F.col("device_")) & (F.col("second") == F.col("second_"))
    within = Window.partitionBy("device", "percent").orderBy("micros")
    found = (
        bought_times.join(seconds, same)
        .withColumn("reached", F.sum("n").over(within))
        .filter("reached >= rank")
        .groupBy(F.col("device").alias("device_"))
        .agg(*[F.min(F.when(F.col("percent") == p, F.col("micros") / 60e6)).alias(f"at_{p}") for p in TIME_PERCENTS])
    )
    names = {"at_25": "p25_minutes", "at_50": "median_minutes", "at_75": "p75_minutes", "at_90": "p90_minutes"}
    return (
        devices.join(found, F.col("device").eqNullSafe(F.col("device_")), "left")
        .select("device", "converters", *[F.col(old).alias(new) for old, new in names.items()])
        .orderBy(F.col("converters").desc(), F.col("device").asc_nulls_last())
    )


def mobile_gap_adjusted(stages: DataFrame, users: DataFrame) -> DataFrame:
    """Purchase conversion on mobile and desktop, as it is and at an equal mix of users.

    Users are compared within their country and signup week; groups with viewers on
    both devices weigh as much as they have viewers. If the adjusted rates still
    differ, the device is worse, not its users.
    """
    viewers = stages.join(users.filter(F.col("device").isin(*COMPARED_DEVICES)), "user_id")
    counts = []
    for device in COMPARED_DEVICES:
        on_device = F.col("device") == device
        counts += [
            F.count_if(on_device).alias(f"{device}_viewers"),
            F.count_if(on_device & (F.col("purchased_at") > F.col("checkout_at"))).alias(f"{device}_buyers"),
        ]
    strata = viewers.groupBy("country", week_start("signup_date").alias("cohort_week")).agg(*counts)
    weight = F.when(F.least("mobile_viewers", "desktop_viewers") > 0, F.col("mobile_viewers") + F.col("desktop_viewers"))
    rows = []
    for device in COMPARED_DEVICES:
        seen, buyers = F.col(f"{device}_viewers"), F.col(f"{device}_buyers")
        rows.append(
            F.struct(
                F.lit(device).alias("device"),
                F.coalesce(F.sum(seen), F.lit(0)).alias("viewers"),
                F.try_divide(100.0 * F.sum(buyers), F.sum(seen)).alias("pct_view_to_purchase"),
                F.coalesce(F.sum(F.when(weight.isNotNull(), seen)), F.lit(0)).alias("compared_viewers"),
                F.try_divide(100.0 * F.sum(F.try_divide(weight * buyers, seen)), F.sum(weight)).alias("adjusted_pct"),
            )
        )
    return strata.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
