"""Streaming ingest of the raw event log into the stored events table.

Accepted rows (non-null ``user_id`` and ``event_time``, null revenue read as 0)
are stored once: a repeated delivery is the same row received at the same
instant. Every micro-batch is compared with the stored rows received in
the same span of the same dates, so rows may arrive in any order and however late, and no
state has to be kept in memory. A batch has a folder of its own, which a retry
replaces. Rejected rows go, with all columns and a reason, to a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplytics.sources.events import is_accepted, quarantine_reason
from shoplytics.streaming.source import event_stream

INGEST_KEY = ("user_id", "event_name", "event_time", "product_id", "revenue_cents", "received_at")
RECEIVED_DATE = "received_date"

# DuckDB statement of the table the ingest leaves after the whole stream.
EVENTS_STREAM_INGEST_SQL = """
SELECT DISTINCT user_id, event_name, event_time, product_id, coalesce(revenue_cents, 0) AS revenue_cents, received_at
FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""


@dataclass
class IngestPaths:
    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def accepted_rows(raw: DataFrame) -> DataFrame:
    revenue = F.coalesce("revenue_cents", F.lit(0).cast("long")).alias("revenue_cents")
    return raw.filter(is_accepted()).select(*[revenue if c == "revenue_cents" else F.col(c) for c in INGEST_KEY])


def store_batch(paths: IngestPaths, batch: DataFrame, batch_id: int) -> None:
    """Write the distinct rows of a micro-batch that no other batch has stored."""
    spark = batch.sparkSession
    rows = batch.distinct().withColumn(RECEIVED_DATE, F.to_date("received_at"))
    received = F.col("received_at")
    spans = rows.groupBy(RECEIVED_DATE).agg(F.min(received).cast("string"), F.max(received).cast("string")).collect()
    if batch_id:
        stored = spark.read.schema(rows.schema.add("batch", "long")).parquet(paths.events)
        same_dates = F.col(RECEIVED_DATE).isin([day for day, *_ in spans if day]) | F.col(RECEIVED_DATE).isNull()
        bounds = [received.between(*[F.lit(t).cast("timestamp_ntz") for t in span]) for day, *span in spans if day]
        same_span = reduce(Column.__or__, bounds, received.isNull())
        stored = stored.filter((F.col("batch") != batch_id) & same_dates & same_span).select(*INGEST_KEY)
        stored = stored.withColumnsRenamed({c: f"_stored_{c}" for c in INGEST_KEY})
        same = [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in INGEST_KEY]
        rows = rows.join(stored, reduce(Column.__and__, same), "left_anti")
    rows = rows.hint("rebalance", RECEIVED_DATE)
    rows.write.mode("overwrite").partitionBy(RECEIVED_DATE).parquet(f"{paths.events}/batch={batch_id}")


def start_ingest(
    spark: SparkSession,
    source_folder: str,
    paths: IngestPaths,
    *,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the accepted-rows and quarantine streams of the files in a folder."""
    return ingest(event_stream(spark, source_folder, file_glob, max_files_per_trigger), paths, available_now=available_now)


def ingest(raw: DataFrame, paths: IngestPaths, *, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the accepted-rows and quarantine streams of raw events."""

    def start(writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", paths.checkpoint(name))
        return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()

    rejected = raw.filter(~is_accepted()).withColumn("reason", quarantine_reason())
    return (
        start(accepted_rows(raw).writeStream.foreachBatch(partial(store_batch, paths)), "events"),
        start(rejected.writeStream.format("parquet").option("path", paths.quarantine), "quarantine"),
    )
