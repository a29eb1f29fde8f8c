"""Funnel stages over a stream, from stored steps instead of memory.

Every micro-batch stores its funnel steps in a folder of its own, which a retry replaces. The stages of a user are
minimums, so repeated and late rows need no care, and reading the report runs the batch funnel over the stored steps.

A user's first view can only move to an earlier time. Steps after the window of the first view known so far therefore never
count again and are left out: within a batch, and again whenever the folders of several batches are merged into a
larger one. What stays of a user seen for years is one view and the steps up to a day after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.columns import STEP_NAMES, VIEW
from shoplytics.operators.funnel import funnel_user_stages
from shoplytics.sources.events import is_accepted
from shoplytics.streaming.marks import MERGED, covering

STEPS = "user_id long, event_name string, event_time timestamp_ntz"


def funnel_steps(raw: DataFrame) -> DataFrame:
    """The funnel steps among raw events, under the load rules."""
    steps = raw.filter(is_accepted() & F.col("event_name").isin(*STEP_NAMES))
    return steps.select("user_id", "event_name", "event_time")


def steps_that_count(steps: DataFrame, window: str = "24 hours") -> DataFrame:
    """The first view of each user and the distinct later steps before the end of its window; all steps of users without a view."""
    is_view = F.col("event_name") == VIEW
    views = steps.filter(is_view).groupBy("user_id").agg(F.min("event_time").alias("viewed_at"))
    later = steps.filter(~is_view).distinct().join(views, "user_id", "left")
    open_end = F.col("viewed_at").isNull() | (F.col("event_time") < F.col("viewed_at") + F.expr(f"INTERVAL {window}"))
    first = views.select("user_id", F.lit(VIEW).alias("event_name"), F.col("viewed_at").alias("event_time"))
    return first.union(later.filter(open_end).select("user_id", "event_name", "event_time"))


class StepTable:
    """The funnel steps of a stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, merged: int = MERGED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merged = merged

    def _folder(self, level: int, last: int) -> str:
        return f"{self.root}/steps/part={level}-{last}"

    def _read(self, folders: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(STEPS).parquet(*[self._folder(*f) for f in folders])

    def _write(self, steps: DataFrame, level: int, last: int) -> None:
        steps_that_count(steps).write.mode("overwrite").parquet(self._folder(level, last))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of ``funnel_steps``."""
        number = batch_id + 1
        self._write(batch, 0, number)
        level, step = 1, 1
        while number % (step * self.merged) == 0:
            self._write(self._read([(level - 1, number - k * step) for k in range(self.merged)]), level, number)
            level, step = level + 1, step * self.merged
        # Written last, so readers see finished batches only.
        self.spark.range(number, number + 1).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/batches/last={number}")

    def steps(self) -> DataFrame:
        """The stored steps of all finished batches."""
        batches = self.spark.read.parquet(f"{self.root}/batches").agg(F.max("id")).first()[0]
        return self._read(list(covering(batches, self.merged)))


def maintain_funnel(raw: DataFrame, root: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep the funnel steps under ``root`` current from a stream of raw events."""

    def add(batch: DataFrame, batch_id: int) -> None:
        StepTable(batch.sparkSession, root).add(batch, batch_id)

    writer = funnel_steps(raw).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()


def read_funnel_stages(spark: SparkSession, root: str) -> DataFrame:
    """Per viewer the first view and the earliest later steps within its window, over all rows so far."""
    return funnel_user_stages(StepTable(spark, root).steps())
