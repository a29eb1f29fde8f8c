"""Readers for the raw behaviour log and the account table, and the load rules
that turn raw client events into the events every report reads.

Load rules: a row needs both ``user_id`` and ``event_time`` (other rows go to a
quarantine with a reason), a null ``revenue_cents`` reads as 0, ``event_name`` is
kept byte for byte, repeated deliveries are kept, and only the five analysed
columns are carried on. The null filters reach the Parquet scan as pushed
filters, and only the selected columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.schemas import (
    RAW_EVENT_COLUMNS,
    RAW_EVENT_SCHEMA,
    STORED_EVENT_COLUMNS,
    USER_SCHEMA,
    require_columns,
)

EVENTS_TABLE = "shop_events"
USERS_TABLE = "shop_users"
LATE_EVENTS_TABLE = "late_events"


def table_path(data_dir: str, table: str) -> str:
    """Location of a table stored as ``<table>.parquet`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw client events with the seven declared columns, checked before any row is read."""
    df = require_columns(spark.read.parquet(path), RAW_EVENT_SCHEMA, f"events at {path}")
    return df.select(*RAW_EVENT_COLUMNS)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The account table (one row per ``user_id``) with its declared columns."""
    df = require_columns(spark.read.parquet(path), USER_SCHEMA, f"users at {path}")
    return df.select(*USER_SCHEMA.fieldNames())


def is_accepted() -> F.Column:
    return F.col("user_id").isNotNull() & F.col("event_time").isNotNull()


def apply_load_rules(raw: DataFrame) -> DataFrame:
    """Stored-event view of raw rows: accepted rows only, null revenue as 0,
    the five analysed columns."""
    return raw.filter(is_accepted()).select(
        "user_id",
        "event_name",
        "event_time",
        "product_id",
        F.coalesce(F.col("revenue_cents"), F.lit(0).cast("long")).alias("revenue_cents"),
    )


def quarantine_reason() -> F.Column:
    return F.when(F.col("user_id").isNull(), F.lit("null_user_id")).otherwise(F.lit("null_event_time"))


def split_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted raw rows unchanged, quarantined rows with a ``reason``).

    Accepted plus quarantined rows equal the input; only a missing ``user_id`` or
    ``event_time`` sends a row to quarantine.
    """
    accepted = raw.filter(is_accepted())
    quarantine = raw.filter(~is_accepted()).withColumn("reason", quarantine_reason())
    return accepted, quarantine


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw events under the load rules: the input of every report."""
    return apply_load_rules(read_raw_events(spark, path))


def kept_events(df: DataFrame) -> DataFrame:
    """Apply the load rules to a frame that is either raw or already stored."""
    if "received_at" in df.columns or "client_context" in df.columns:
        return apply_load_rules(df)
    return df.filter(is_accepted()).select(*STORED_EVENT_COLUMNS)
