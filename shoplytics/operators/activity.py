"""Per-user activity and its daily summaries: active days, active weeks, the
trailing-window power-user curve and daily KPIs.

Counts of distinct users per day are computed in two levels: first one row per
(day, user), which partial-aggregates a heavy account's rows inside each map
task, then one row per day. No step collects a user's rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, date_literal, event_date, ntz_literal, pct, week_start
from shoplytics.operators.anchor import anchor_time
from shoplytics.operators.sql_common import KEPT_EVENTS_SQL

# DuckDB statement of distinct active dates per user with a purchase flag.
USER_ACTIVE_DAYS_SQL = f"""
SELECT user_id, CAST(event_time AS DATE) AS activity_date, bool_or(event_name = 'purchase') AS purchased
FROM ({KEPT_EVENTS_SQL}) GROUP BY 1, 2
"""

# DuckDB statement of distinct active weeks per user.
USER_ACTIVE_WEEKS_SQL = f"""
SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS active_week
FROM ({KEPT_EVENTS_SQL})
"""


# DuckDB statement of the daily KPIs.
DAILY_KPIS_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL}), d AS (
  SELECT CAST(event_time AS DATE) AS activity_date,
    count(DISTINCT user_id) AS dau,
    count(DISTINCT CASE WHEN event_name = 'purchase' THEN user_id END) AS buyers,
    count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
    CAST(coalesce(sum(revenue_cents) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS revenue_cents
  FROM kept GROUP BY 1
)
SELECT activity_date, dau, buyers, purchases, revenue_cents,
  revenue_cents::DOUBLE / NULLIF(purchases, 0) AS aov_cents
FROM d ORDER BY activity_date
"""


def user_active_days(events: DataFrame) -> DataFrame:
    """One row per (user, activity date) with ``purchased`` true when the user
    bought that day."""
    return events.groupBy("user_id", event_date().alias("activity_date")).agg(
        F.bool_or(F.col("event_name") == PURCHASE).alias("purchased")
    )


def user_active_weeks(events: DataFrame) -> DataFrame:
    """One row per (user, Monday-start week) with any event."""
    return events.select("user_id", week_start(event_date()).alias("active_week")).distinct()


def trailing_window(events: DataFrame, days: int, as_of: dt.datetime | None = None) -> DataFrame:
    """Kept events with ``event_time >= anchor − days`` (inclusive bound).

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    When the frame carries the stored ``event_date`` partition column, the
    matching date bound is added so that older partitions are never opened.
    ``as_of`` overrides the anchor (the latest event time).
    """
    t0 = anchor_time(events) if as_of is None else as_of
    if t0 is None:
        return events.filter(F.lit(False))
    lower = t0 - dt.timedelta(days=days)
    window = events.filter(F.col("event_time") >= ntz_literal(lower))
    if "event_date" in events.columns:
        window = window.filter(F.col("event_date") >= date_literal(lower.date()))
    return window


def power_user_curve(events: DataFrame, days: int = 28, as_of: dt.datetime | None = None) -> DataFrame:
    """Histogram of distinct active dates per user in the trailing window."""
    window = trailing_window(events, days, as_of)
    per_user = (
        window.select("user_id", event_date().alias("d"))
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("L_value"))
    )
    hist = per_user.groupBy("L_value").agg(F.count(F.lit(1)).alias("users"))
    # At most days + 1 histogram rows, so the grand total over them is tiny.
    total = F.sum("users").over(Window.partitionBy())
    return hist.select(
        F.col("L_value").cast("long").alias("L_value"), "users", pct(F.col("users"), total).alias("pct_of_active_users")
    ).orderBy("L_value")


def active_date_windows(events: DataFrame, windows: int, days: int = 28, as_of: dt.datetime | None = None) -> DataFrame:
    """Per user, the active dates of the latest ``windows`` spans of ``days`` days, counted back from the anchor.

    Span 0 ends with the latest event time, span 1 where span 0 begins, and so on; a span includes its beginning.
    ``dates_k`` holds the active dates of span k as bits, bit 0 being the date on which it ends; it is null
    without events. ``bought_k`` tells whether the user bought. One pass over the events with partial results in every
    task, so an account's events never meet. Spans may have up to 62 days.
    """
    end = anchor_time(events) if as_of is None else as_of
    if end is None:
        end = dt.datetime(1970, 1, 1)
    columns, later = [], None
    for k in range(windows):
        begin = end - dt.timedelta(days=days)
        inside = F.col("event_time") >= ntz_literal(begin)
        if later is not None:
            inside &= F.col("event_time") < ntz_literal(later)
        age = F.datediff(date_literal(end.date()), event_date())
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), age)
        columns += [
            F.bit_or(F.when(inside, bit)).alias(f"dates_{k}"),
            F.coalesce(F.bool_or(inside & (F.col("event_name") == PURCHASE)), F.lit(False)).alias(f"bought_{k}"),
        ]
        end = later = begin
    return trailing_window(events, days * windows, as_of).groupBy("user_id").agg(*columns)


def daily_kpis(events: DataFrame) -> DataFrame:
    """Per activity date: DAU, buyers, purchases, revenue and average order value."""
    is_purchase = F.col("event_name") == PURCHASE
    per_user_day = events.groupBy(event_date().alias("activity_date"), "user_id").agg(
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("revenue_cents")).otherwise(F.lit(0))).alias("revenue_cents"),
    )
    daily = per_user_day.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("dau"),
        F.count_if(F.col("purchases") > 0).alias("buyers"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("revenue_cents").cast("long").alias("revenue_cents"),
    )
    return daily.select(
        "activity_date",
        "dau",
        "buyers",
        "purchases",
        "revenue_cents",
        F.try_divide(F.col("revenue_cents").cast("double"), F.col("purchases").cast("double")).alias("aov_cents"),
    ).orderBy("activity_date")
