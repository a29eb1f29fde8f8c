"""The data's own "now": the latest kept event time.

Trailing-window reports (power-user curve, engagement features, weekly buyers)
measure from the latest event in the data, never from the wall clock. The anchor
is computed once as a scalar so the window bound reaches the Parquet scan as a
literal pushed filter, and only recent row groups are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# DuckDB statement of the anchor over the raw table, used as an independent check.
ANALYSIS_ANCHOR_SQL = """
SELECT max(event_time) AS anchor_time, CAST(max(event_time) AS DATE) AS anchor_date
FROM shop_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""


def analysis_anchor(events: DataFrame) -> DataFrame:
    """One row: ``anchor_time`` (latest event_time) and its date; nulls when empty."""
    return events.agg(F.max("event_time").alias("anchor_time")).select(
        "anchor_time", F.to_date("anchor_time").alias("anchor_date")
    )


def anchor_time(events: DataFrame) -> dt.datetime | None:
    """The latest event time as a Python value (a one-row aggregate).

    On stored events that carry the ``event_date`` partition column, the latest
    date is found first (a scan of the partition column only) and the latest
    time is then read from that one partition.
    """
    if "event_date" in events.columns:
        last_day = events.agg(F.max("event_date")).first()[0]
        if last_day is None:
            return None
        events = events.filter(F.col("event_date") == F.lit(last_day.isoformat()).cast("date"))
    return events.agg(F.max("event_time")).first()[0]


def anchor_date(events: DataFrame) -> dt.date | None:
    t = anchor_time(events)
    return None if t is None else t.date()
