"""Revenue concentration: exact spend deciles of purchasers and the share of
revenue each decile holds, plus approximate decile cut points.

Lifetime revenue is one aggregation per purchaser; deciles are exact NTILE
buckets (spend descending, ``user_id`` ascending) found from counts, without a sort.
The decile table has at most ten rows, so its running share is a tiny window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, pct
from shoplytics.functions.ranking import exact_ntile
from shoplytics.functions.workspace import materialize
from shoplytics.operators.sql_common import KEPT_EVENTS_SQL, pct_sql

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

_USER_REVENUE_SQL = f"""
SELECT user_id, CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents
FROM ({KEPT_EVENTS_SQL}) WHERE event_name = 'purchase' GROUP BY user_id
"""

# DuckDB statement of each purchaser's spend decile (1 spends most).
USER_REVENUE_DECILES_SQL = f"""
SELECT user_id, revenue_cents, CAST(ntile(10) OVER (ORDER BY revenue_cents DESC, user_id) AS INTEGER) AS revenue_decile
FROM ({_USER_REVENUE_SQL})
"""

# DuckDB statement of the revenue concentration table.
REVENUE_CONCENTRATION_SQL = f"""
WITH d AS (
  SELECT revenue_decile, count(*) AS n_users, sum(revenue_cents) AS cents
  FROM ({USER_REVENUE_DECILES_SQL}) GROUP BY 1
)
SELECT revenue_decile, n_users, cents::DOUBLE / 100 AS decile_revenue_dollars,
  {pct_sql('cents', 'sum(cents) OVER ()')} AS pct_of_total_revenue,
  {pct_sql('sum(cents) OVER (ORDER BY revenue_decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'sum(cents) OVER ()')}
    AS cumulative_pct
FROM d ORDER BY revenue_decile
"""


def user_revenue(events: DataFrame) -> DataFrame:
    """Lifetime purchase revenue of every purchaser."""
    return (
        events.filter(F.col("event_name") == PURCHASE)
        .groupBy("user_id")
        .agg(F.sum("revenue_cents").cast("long").alias("revenue_cents"))
    )


def user_revenue_deciles(events: DataFrame, buckets: int = 10) -> DataFrame:
    """Each purchaser's revenue and exact spend decile (1 spends most)."""
    buyers = materialize(user_revenue(events))
    decile = exact_ntile(buyers, -F.col("revenue_cents"), F.col("user_id"), buckets)
    return buyers.select("user_id", "revenue_cents", decile.alias("revenue_decile"))


def revenue_concentration(deciles: DataFrame) -> DataFrame:
    """Users, revenue, share and cumulative share per spend decile."""
    per = deciles.groupBy("revenue_decile").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("revenue_cents").alias("cents")
    )
    # At most ten rows: the running and grand totals are tiny windows.
    total = F.sum("cents").over(Window.partitionBy())
    running = F.sum("cents").over(
        Window.orderBy("revenue_decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.select(
        "revenue_decile",
        "n_users",
        (F.col("cents").cast("double") / F.lit(100.0)).alias("decile_revenue_dollars"),
        pct(F.col("cents"), total).alias("pct_of_total_revenue"),
        pct(running, total).alias("cumulative_pct"),
    ).orderBy("revenue_decile")


def approx_revenue_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile cut points of lifetime revenue per purchaser (rank
    error about 1/accuracy), from Spark's mergeable quantile summaries."""
    cuts = user_revenue(events).agg(
        F.percentile_approx(
            F.col("revenue_cents").cast("double"), F.array(*[F.lit(q) for q in DECILES]), accuracy
        ).alias("cuts")
    )
    qs = F.array(*[F.lit(q) for q in DECILES])
    return cuts.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("cuts").alias("revenue_cents")))).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("revenue_cents").cast("double").alias("revenue_cents")
    ).filter(F.col("revenue_cents").isNotNull()).orderBy("quantile")
