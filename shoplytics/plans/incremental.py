"""Incremental maintenance of the daily weekly-buyers series after a late batch.

The series is stored partitioned by report date. After the batch is merged into
the event store, only report dates whose trailing window [d − 6, d] holds a
newly stored row can change; those dates are recomputed from the stored events
of the dates their windows cover (partition-pruned reads) and written with a
dynamic partition overwrite, so every other report date's files stay untouched.
A rerun with the same batch merges nothing and therefore rewrites nothing. The
dates to restate are marked before the merge and marked as done after the rewrite, so a
job that stops in between finishes its work when it runs again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators.north_star import wpau_daily
from shoplytics.sources.store import EventStore, rows_to_add

# Marks of refreshes beside the series: the dates one begins with, and a null date when it has ended.
PENDING = "refresh string, event_date date"


class WpauSeries:
    """The daily WPAU series stored as a Parquet table partitioned by report date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # The series has one row per date, so clustering it by date before writing
    # costs nothing and leaves one file per date.
    def replace(self, series: DataFrame) -> None:
        (
            series.select("wpau", "report_date")
            .repartition("report_date")
            .write.mode("overwrite")
            .partitionBy("report_date")
            .parquet(self.path)
        )

    def overwrite_dates(self, rows: DataFrame) -> None:
        (
            rows.select("wpau", "report_date")
            .repartition("report_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_date")
            .parquet(self.path)
        )

    @property
    def pending_path(self) -> str:
        return f"{self.path}_pending"

    def pending(self) -> tuple[set[str], set[dt.date]]:
        """The refreshes that have not ended, and the dates of stored events that they did not bring to the series."""
        try:
            marks = self.spark.read.schema(PENDING).parquet(self.pending_path).collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return set(), set()
            raise
        ended = {m.refresh for m in marks if m.event_date is None}
        open_marks = [m for m in marks if m.refresh not in ended]
        return {m.refresh for m in open_marks}, {m.event_date for m in open_marks}

    def mark(self, rows: list[tuple[str, dt.date | None]]) -> None:
        """Add marks (refresh, date): the dates that a refresh begins with, or a null date when it has ended.

        Marks are only ever added, so a stop at any point loses none.
        """
        self.spark.createDataFrame(rows, PENDING).coalesce(1).write.mode("append").parquet(self.pending_path)

    def read(self) -> DataFrame:
        df = self.spark.read.parquet(self.path)
        return df.select(F.col("report_date").cast("date"), F.col("wpau").cast("long")).orderBy("report_date")


def affected_report_dates(new_dates: list[dt.date], days: int = 7) -> list[dt.date]:
    """Report dates whose trailing window contains one of ``new_dates``."""
    return sorted({d + dt.timedelta(days=i) for d in new_dates for i in range(days)})


def refresh_wpau(store: EventStore, series: WpauSeries, late_raw: DataFrame, days: int = 7) -> DataFrame:
    """Merge ``late_raw`` into ``store`` and restate the affected report dates of
    ``series``; returns the full refreshed series."""
    delta = rows_to_add(store, late_raw)
    new_dates = {r[0] for r in delta.select(F.to_date("event_time")).distinct().collect()}
    refreshes, pending_dates = series.pending()
    if new_dates:
        refresh = uuid.uuid4().hex
        series.mark([(refresh, d) for d in sorted(new_dates)])
        refreshes.add(refresh)
    new_dates |= pending_dates
    store.write_events(delta, mode="append")
    affected = affected_report_dates(sorted(new_dates), days)
    if affected:
        needed = sorted({a - dt.timedelta(days=i) for a in affected for i in range(days)})
        recomputed = wpau_daily(store.events_on(needed), days).filter(F.col("report_date").isin(affected))
        series.overwrite_dates(recomputed)
        series.mark([(refresh, None) for refresh in sorted(refreshes)])
    return series.read()
