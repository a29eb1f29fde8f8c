"""Declared schemas of the raw files and of the stored tables, and the check that
runs before any row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("revenue_cents", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("client_context", T.StringType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
    ]
)

STORED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("revenue_cents", T.LongType()),
    ]
)

RAW_EVENT_COLUMNS = RAW_EVENT_SCHEMA.fieldNames()
STORED_EVENT_COLUMNS = STORED_EVENT_SCHEMA.fieldNames()


class SchemaMismatch(ValueError):
    """A required column is missing or has another type."""


def require_columns(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Fail unless ``df`` has every column of ``schema`` with the same type.

    Only the schema is inspected, so this runs before any row is read or written.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df
