"""Reports kept current over the event stream.

Daily and weekly counts of users are counts of distinct marks (see ``marks``): late rows add to the groups of their own dates,
and nothing is held in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, event_date, week_start
from shoplytics.operators.retention import cell_shares, observed_cells, signup_cohorts
from shoplytics.sources.events import is_accepted
from shoplytics.streaming.marks import MarkReport, MarkTable

# DuckDB statement of the DAU table the stream leaves after the whole stream.
DAU_STREAM_SQL = """
SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT user_id) AS dau
FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def _kept(raw: DataFrame) -> DataFrame:
    return raw.filter(is_accepted())


def dau_report() -> MarkReport:
    """Daily active users: a mark per date and user."""
    return MarkReport(
        marks=lambda raw: _kept(raw).select("user_id", event_date().alias("day")),
        counts=lambda new: new.groupBy(F.col("day").alias("activity_date")).agg(F.count("*").alias("dau")),
    )


def read_dau(spark: SparkSession, table: str) -> DataFrame:
    return MarkTable(spark, table).counts().groupBy("activity_date").agg(F.sum("dau").alias("dau")).orderBy("activity_date")


def wpau_report(days: int = 7) -> MarkReport:
    """Weekly buyers: a mark per buyer and report date whose ``days`` dates hold a purchase, and one without a user per date with events."""

    def marks(raw: DataFrame) -> DataFrame:
        kept = _kept(raw).select("user_id", "event_name", event_date().alias("d")).distinct()
        covered = F.explode(F.sequence("d", F.date_add("d", days - 1))).alias("day")
        return kept.filter(F.col("event_name") == PURCHASE).select("user_id", covered).union(_dates(kept, "d"))

    def counts(new: DataFrame) -> DataFrame:
        reported = F.count_if(F.col("user_id").isNull()).alias("reported")
        return new.groupBy(F.col("day").alias("report_date")).agg(F.count("user_id").alias("wpau"), reported)

    return MarkReport(marks, counts)


def _dates(events: DataFrame, day: str) -> DataFrame:
    """The dates with events, as marks without a user."""
    return events.select(F.lit(None).cast("long").alias("user_id"), F.col(day).alias("day")).distinct()


def read_wpau(spark: SparkSession, table: str) -> DataFrame:
    sums = MarkTable(spark, table).counts().groupBy("report_date").agg(F.sum("wpau").alias("wpau"), F.sum("reported").alias("reported"))
    return sums.filter("reported > 0").select("report_date", "wpau").orderBy("report_date")


def retention_report(users: DataFrame, weeks: int = 12) -> MarkReport:
    """Weekly cohort retention: a mark per week and user, and one without a user per date with events, for the latest date seen.

    ``users`` is the table of accounts, which stays as it is while the stream runs.
    """

    def marks(raw: DataFrame) -> DataFrame:
        kept = _kept(raw).select("user_id", event_date().alias("d")).distinct()
        return kept.select("user_id", week_start("d").alias("day")).union(_dates(kept, "d"))

    def counts(new: DataFrame) -> DataFrame:
        active = new.join(signup_cohorts(users), "user_id").withColumn("week_offset", (F.datediff("day", "cohort_week") / 7).cast("int"))
        cells = active.filter(F.col("week_offset").between(0, weeks - 1) & (F.col("day") >= F.col("cohort_week")))
        cells = cells.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("active_users"))
        latest = new.filter("user_id IS NULL").agg(F.max("day").alias("latest_date"))
        return cells.unionByName(latest, allowMissingColumns=True)

    return MarkReport(marks, counts)


def _cells(counts: DataFrame) -> DataFrame:
    cells = counts.filter("cohort_week IS NOT NULL").groupBy("cohort_week", "week_offset")
    return cells.agg(F.sum("active_users").alias("active_users"))


def read_retention(spark: SparkSession, table: str, users: DataFrame) -> DataFrame:
    """Retention of all cells with active users so far."""
    return cell_shares(_cells(MarkTable(spark, table).counts()), users)


def read_retention_censored(spark: SparkSession, table: str, users: DataFrame, weeks: int = 12) -> DataFrame:
    """Retention of the cells whose whole week lies on or before the latest date seen; later rows still count in them."""
    counts = MarkTable(spark, table).counts()
    return observed_cells(_cells(counts), users, counts.agg(F.max("latest_date")).first()[0], weeks)
