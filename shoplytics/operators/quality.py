"""Health checks of a raw event delivery: quarantine, repeated deliveries,
misspelt step names, a one-row summary and accounts missing from the user table.

Repeats are rows that are equal in all seven raw columns (null equals null,
strings compare byte for byte). Only rows that may have copies are grouped, partly
inside each map task, so a row delivered very many times does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, STEP_NAMES, normalized_name
from shoplytics.functions.repeats import count_copies, split_repeats
from shoplytics.sources.events import split_events
from shoplytics.sources.schemas import RAW_EVENT_COLUMNS

# DuckDB statement of the quarantine.
VALIDATE_EVENTS_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'null_user_id' ELSE 'null_event_time' END AS reason
FROM shop_events WHERE user_id IS NULL OR event_time IS NULL
"""

# DuckDB statement of collapsed repeated deliveries.
DEDUPE_EVENTS_SQL = """
SELECT user_id, event_name, event_time, product_id, revenue_cents, received_at, client_context, count(*) AS copies
FROM shop_events GROUP BY ALL
"""

_STEPS_SQL = ", ".join(f"'{s}'" for s in STEP_NAMES)

# DuckDB statement of misspelt step names.
EVENT_NAME_VARIANTS_SQL = f"""
WITH n AS (
  SELECT event_name, lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')) AS step_name, count(*) AS rows
  FROM shop_events GROUP BY event_name
)
SELECT * FROM n WHERE event_name NOT IN ({_STEPS_SQL}) AND step_name IN ({_STEPS_SQL})
ORDER BY step_name, event_name
"""

# DuckDB statement of the one-row health check.
EVENT_QUALITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user_id_rows,
  count(*) FILTER (WHERE event_time IS NULL) AS null_event_time_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS repeated_rows,
  count(*) FILTER (WHERE event_name IN ({_STEPS_SQL})) AS step_rows,
  count(*) FILTER (WHERE event_name NOT IN ({_STEPS_SQL})
    AND lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')) IN ({_STEPS_SQL})) AS variant_rows,
  count(*) FILTER (WHERE event_time IS NOT NULL AND received_at > event_time + INTERVAL 24 HOUR) AS late_rows,
  count(*) FILTER (WHERE event_name = 'purchase' AND revenue_cents IS NULL) AS purchase_null_revenue_rows
FROM shop_events
"""

# DuckDB statement of accounts missing from the user table.
ORPHAN_EVENTS_SQL = """
SELECT user_id, count(*) AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM shop_events e
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = e.user_id)
GROUP BY user_id
"""


def validate_events(raw: DataFrame) -> DataFrame:
    """Rows with a null ``user_id`` or ``event_time``, unchanged, with a reason."""
    return split_events(raw)[1]


def write_validated(raw: DataFrame, folder: str) -> tuple[str, str]:
    """Write accepted rows (unchanged) and the quarantine as two tables under
    ``folder``; returns their paths. Each row lands in exactly one of them."""
    accepted, quarantine = split_events(raw)
    root = folder.rstrip("/")
    accepted.write.mode("overwrite").parquet(f"{root}/accepted")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return f"{root}/accepted", f"{root}/quarantine"


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row with the number of copies received."""
    return count_copies(raw.select(*RAW_EVENT_COLUMNS))


def _is_step(name: F.Column) -> F.Column:
    return name.isin(*STEP_NAMES)


def _is_variant(name: F.Column) -> F.Column:
    return ~_is_step(name) & normalized_name(name).isin(*STEP_NAMES)


def event_name_variants(raw: DataFrame) -> DataFrame:
    """Names that are not step names but become one after trimming white space
    and lower-casing, with their row counts."""
    names = raw.groupBy("event_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        names.filter(_is_variant(F.col("event_name")))
        .select("event_name", normalized_name("event_name").alias("step_name"), "rows")
        .orderBy("step_name", "event_name")
    )


def event_quality_summary(raw: DataFrame) -> DataFrame:
    """One row of counts: nulls, repeats, step and variant names, late arrivals
    and purchases without revenue; all zero for an empty delivery.

    Rows are first counted per event name, so name checks (white-space trimming) run
    once per name. Only rows that may have copies are compared with each other.
    """
    name = F.col("event_name")

    late = F.col("event_time").isNotNull() & (
        F.col("received_at") > F.col("event_time") + F.expr("INTERVAL 24 HOURS")
    )
    per_name = raw.groupBy("event_name").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("event_time").isNull()).alias("null_time"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("revenue_cents").isNull()).alias("null_revenue"),
    )
    _, others = split_repeats(raw.select(*RAW_EVENT_COLUMNS))
    repeated = others.groupBy(*RAW_EVENT_COLUMNS).agg((F.count("*") - 1).alias("repeated"))
    counts = per_name.unionByName(repeated.agg(F.sum("repeated").alias("repeated")), allowMissingColumns=True)

    def total(c) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return counts.agg(
        total("total").alias("total_rows"),
        total("null_user").alias("null_user_id_rows"),
        total("null_time").alias("null_event_time_rows"),
        total("repeated").alias("repeated_rows"),
        total(F.when(_is_step(name), F.col("total"))).alias("step_rows"),
        total(F.when(_is_variant(name), F.col("total"))).alias("variant_rows"),
        total("late").alias("late_rows"),
        total(F.when(name == PURCHASE, F.col("null_revenue"))).alias("purchase_null_revenue_rows"),
    )


def orphan_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts with kept events but no row in ``users``: event count and span.
    Events are reduced to one row per account before the anti-join."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return per_user.join(users.select("user_id"), "user_id", "left_anti")
