"""The raw event log as a stream: files dropped into a folder, read with the declared raw schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sources.events import table_path
from shoplytics.sources.schemas import RAW_EVENT_SCHEMA


def event_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw events arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Raw events of one table in ``folder``: a Parquet file, or a folder of them, named ``<table>.parquet``.

    A stream takes a single file only by a pattern, so the braces make one of the name.
    """
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA).option("basePath", folder)
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
