"""Exact distinct counts over a stream, kept in tables instead of memory.

A report counts marks: distinct (day, user) rows, such as a user active on a date. A micro-batch compares its marks
with the stored ones of the same days, stores the new ones, and adds their counts to the report. So a batch reads
only the days it touches, rows may come in any order and however late, and a restart needs nothing but the tables.

Each batch has folders of its own, which a retry replaces. Every 32 batches are merged into one folder, every 32 of these
into a larger one, and so on, so the marks of a million batches are read from at most some 120 folders. Folders that a larger
one covers are not read again and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGED = 32
MARKS = "user_id long, part string, day date"


@dataclass
class MarkReport:
    """``marks`` makes ``day`` and ``user_id`` (null allowed) from the user, name and time of raw events; ``counts`` turns new marks into numbers to add up."""

    marks: Callable[[DataFrame], DataFrame]
    counts: Callable[[DataFrame], DataFrame]


def covering(batches: int, merged: int = MERGED) -> Iterator[tuple[int, int]]:
    """(level, last batch) of the folders that together hold the first ``batches`` batches; level k spans merged^k of them."""
    while batches:
        level = 0
        while batches % merged ** (level + 1) == 0:
            level += 1
        yield level, batches
        batches -= merged**level


class MarkTable:
    """The marks and counts of one report under ``root``."""

    def __init__(self, spark: SparkSession, root: str, merged: int = MERGED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merged = merged

    def _folder(self, level: int, last: int) -> str:
        return f"{self.root}/marks/part={level}-{last}"

    def _read(self, folders: list[tuple[int, int]]) -> DataFrame:
        reader = self.spark.read.schema(MARKS).option("basePath", f"{self.root}/marks")
        return reader.parquet(*[self._folder(*f) for f in folders]).drop("part")

    def _write(self, marks: DataFrame, level: int, last: int) -> None:
        marks.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(self._folder(level, last))

    def add(self, report: MarkReport, batch: DataFrame, batch_id: int) -> None:
        """Store the new marks of a micro-batch and their counts."""
        number = batch_id + 1
        marks = report.marks(batch).select("user_id", "day").distinct().persist()
        days = [r[0] for r in marks.select("day").distinct().collect()]
        new = marks
        if batch_id and days:
            stored = self._read(list(covering(batch_id, self.merged))).filter(F.col("day").isin(days))
            stored = stored.withColumnsRenamed({"user_id": "_user", "day": "_day"})
            new = marks.join(stored, (F.col("day") == F.col("_day")) & F.col("user_id").eqNullSafe(F.col("_user")), "left_anti")
        self._write(new, 0, number)
        marks.unpersist()
        counts = report.counts(self._read([(0, number)]))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/counts/batch={number}")
        level, step = 1, 1
        while number % (step * self.merged) == 0:
            parts = [(level - 1, number - k * step) for k in range(self.merged)]
            self._write(self._read(parts), level, number)
            level, step = level + 1, step * self.merged

    def counts(self) -> DataFrame:
        """The counts of all batches, to be added up per group."""
        return self.spark.read.parquet(f"{self.root}/counts").drop("batch")


def maintain(raw: DataFrame, report: MarkReport, root: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep ``report`` under ``root`` current from a stream of raw events."""

    def add(batch: DataFrame, batch_id: int) -> None:
        MarkTable(batch.sparkSession, root).add(report, batch, batch_id)

    # A batch is read with these columns only, not with the long client descriptions.
    writer = raw.select("user_id", "event_name", "event_time").writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()
