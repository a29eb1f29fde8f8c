"""Fragments shared by the DuckDB statements that state expected results."""

# Raw rows under the load rules.
KEPT_EVENTS_SQL = """
SELECT user_id, event_name, event_time, product_id, coalesce(revenue_cents, 0) AS revenue_cents
FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""


def pct_sql(a: str, b: str) -> str:
    """100·a/b in doubles rounded half away from zero to two decimals."""
    return f"round(100.0::DOUBLE * ({a}) / NULLIF({b}, 0) * 100) / 100"
