"""Recency, frequency and monetary (RFM) scoring of purchasers.

Metrics are one aggregation per purchaser (partial-aggregated, so a heavy buyer
costs nothing extra). Quintile scores are exact SQL ``NTILE`` buckets over all
purchasers with ``user_id`` as the tie-break. The metrics are stored once, so events
are scanned once; where the buckets start is found from counts, without a sort.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, date_literal, pct
from shoplytics.functions.ranking import exact_ntile
from shoplytics.functions.workspace import materialize
from shoplytics.operators.anchor import anchor_date
from shoplytics.operators.sql_common import KEPT_EVENTS_SQL, pct_sql

RFM_COLUMNS = ("user_id", "recency_days", "frequency", "monetary_cents")
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_segment")

# DuckDB statement of the per-purchaser RFM metrics.
RFM_METRICS_SQL = f"""
WITH kept AS ({KEPT_EVENTS_SQL}), a AS (SELECT CAST(max(event_time) AS DATE) AS d FROM kept)
SELECT user_id, CAST(date_diff('day', CAST(max(event_time) AS DATE), any_value(a.d)) AS BIGINT) AS recency_days,
  count(*) AS frequency, CAST(sum(revenue_cents) AS BIGINT) AS monetary_cents
FROM kept, a WHERE event_name = 'purchase' GROUP BY user_id
"""

# DuckDB statement of the RFM quintile scores (NTILE with a user_id tie-break).
RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}), s AS (
  SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency_days, user_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary_cents, user_id) AS INTEGER) AS m_score
  FROM m
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_segment FROM s
"""

# DuckDB statement of the 100 best-scoring purchasers.
RFM_TOP_USERS_SQL = f"""
SELECT * FROM ({RFM_SCORES_SQL}) ORDER BY r_score DESC, f_score DESC, m_score DESC, user_id LIMIT 100
"""

# DuckDB statement of the champion purchasers.
RFM_CHAMPIONS_SQL = f"SELECT * FROM ({RFM_SCORES_SQL}) WHERE r_score >= 4 AND f_score >= 4 AND m_score >= 4"

# DuckDB statement of purchasers per RFM code.
RFM_SEGMENT_COUNTS_SQL = f"""
WITH c AS (SELECT rfm_segment, count(*) AS users FROM ({RFM_SCORES_SQL}) GROUP BY 1)
SELECT rfm_segment, users, {pct_sql('users', 'sum(users) OVER ()')} AS pct_of_purchasers
FROM c ORDER BY users DESC, rfm_segment
"""

# DuckDB statement of RFM metrics with account tenure.
RFM_TENURE_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
a AS (SELECT CAST(max(event_time) AS DATE) AS d FROM ({KEPT_EVENTS_SQL}))
SELECT m.*, CAST(date_diff('day', u.signup_date, a.d) AS BIGINT) AS tenure_days
FROM m LEFT JOIN shop_users u USING (user_id), a
"""


def rfm_metrics(events: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency (calendar-date boundaries to the anchor date), purchase count and
    spend of every purchaser over all history."""
    today = anchor_date(events) if as_of is None else as_of
    per_user = (
        events.filter(F.col("event_name") == PURCHASE)
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("revenue_cents").cast("long").alias("monetary_cents"),
        )
    )
    anchor = date_literal(today) if today is not None else F.lit(None).cast("date")
    return per_user.select(
        "user_id",
        F.datediff(anchor, F.to_date("_last")).cast("long").alias("recency_days"),
        "frequency",
        "monetary_cents",
    )


def rfm_scores(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Quintile scores (recency reversed so the most recent scores highest) and
    the three-digit code r, f, m."""
    metrics = materialize(metrics)
    with ThreadPoolExecutor() as pool:
        quintiles = pool.map(lambda c: exact_ntile(metrics, F.col(c), F.col("user_id"), buckets), RFM_COLUMNS[1:])
        recency, frequency, monetary = quintiles
    scored = metrics.select(
        *RFM_COLUMNS, (buckets + 1 - recency).alias("r_score"), frequency.alias("f_score"), monetary.alias("m_score")
    )
    r = F.col("r_score")
    return scored.select(
        *RFM_COLUMNS,
        "r_score",
        "f_score",
        "m_score",
        F.concat(r.cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_segment"
        ),
    )


def rfm_top_users(scores: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best purchasers by r, f, m descending, then user_id."""
    return scores.orderBy(
        F.col("r_score").desc(), F.col("f_score").desc(), F.col("m_score").desc(), F.col("user_id").asc()
    ).limit(n)


def rfm_champions(scores: DataFrame, floor: int = 4) -> DataFrame:
    """Purchasers with all three scores at least ``floor``."""
    return scores.filter((F.col("r_score") >= floor) & (F.col("f_score") >= floor) & (F.col("m_score") >= floor))


def rfm_segment_counts(scores: DataFrame) -> DataFrame:
    """Purchasers and their share per occurring RFM code."""
    counts = scores.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("users"))
    # At most buckets**3 codes, so the grand total over them is tiny.
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("rfm_segment", "users", pct(F.col("users"), total).alias("pct_of_purchasers")).orderBy(
        F.col("users").desc(), F.col("rfm_segment").asc()
    )


def rfm_tenure(metrics: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """RFM metrics with days from signup to the anchor date (null when unknown)."""
    anchor = date_literal(as_of) if as_of is not None else F.lit(None).cast("date")
    return metrics.join(users.select("user_id", "signup_date"), "user_id", "left").select(
        *RFM_COLUMNS, F.datediff(anchor, F.col("signup_date")).cast("long").alias("tenure_days")
    )
