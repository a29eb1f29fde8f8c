"""The stored event and account tables.

An ``EventStore`` is a folder holding two Parquet tables, ``events`` (partitioned
by event date, so date-bounded jobs such as the late-batch merge read only the
dates they touch) and ``users``. Replacing a table overwrites it; merging a late
batch appends only rows the table does not yet hold, so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.workspace import materialize
from shoplytics.sources.events import apply_load_rules
from shoplytics.sources.schemas import STORED_EVENT_COLUMNS, STORED_EVENT_SCHEMA, USER_SCHEMA, require_columns

PARTITION_COLUMN = "event_date"


class EventStore:
    """Stored ``events`` and ``users`` tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def users_path(self) -> str:
        return f"{self.root}/users"

    def exists(self) -> bool:
        """Whether both tables are there; the users are written last."""
        try:
            self.users()
            self.events()
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def replace(self, events: DataFrame, users: DataFrame) -> None:
        """Overwrite both tables. Both inputs are checked before anything is written."""
        require_columns(events, STORED_EVENT_SCHEMA, "stored events")
        require_columns(users, USER_SCHEMA, "stored users")
        self.write_events(events, mode="overwrite")
        users.select(*USER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self.users_path)

    def write_events(self, events: DataFrame, mode: str) -> None:
        """Write events partitioned by date.

        Rows are rebalanced on the date first: adaptive execution splits a busy date over several tasks and gives
        one task many quiet dates, so late or wrongly dated rows do not make every task open a file for every date.
        """
        rows = events.select(*STORED_EVENT_COLUMNS).withColumn(PARTITION_COLUMN, F.to_date("event_time"))
        rows.hint("rebalance", PARTITION_COLUMN).write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(self.events_path)

    def events(self, with_date: bool = False) -> DataFrame:
        """The stored events; raises if the table does not exist.

        With ``with_date`` the partition column ``event_date`` is kept, so that
        time-bounded operators can add a date bound Spark uses to skip whole
        partitions.
        """
        df = self.spark.read.parquet(self.events_path)
        cols = [F.col(f.name).cast(f.dataType) for f in STORED_EVENT_SCHEMA.fields]
        if with_date:
            cols.append(F.col(PARTITION_COLUMN).cast("date").alias(PARTITION_COLUMN))
        return df.select(*cols)

    def events_on(self, dates: list) -> DataFrame:
        """Stored events of the given dates only (partition pruning)."""
        df = self.spark.read.parquet(self.events_path)
        return df.filter(F.col(PARTITION_COLUMN).isin(dates)).select(
            *[F.col(f.name).cast(f.dataType) for f in STORED_EVENT_SCHEMA.fields]
        )

    def users(self) -> DataFrame:
        """The stored users; raises if the table does not exist."""
        return self.spark.read.parquet(self.users_path).select(*USER_SCHEMA.fieldNames())


def new_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct rows of ``batch`` (already under the load rules) that equal no row
    of ``stored``, comparing all five columns with null equal to null."""
    batch = batch.select(*STORED_EVENT_COLUMNS).distinct()
    # Only stored rows of a user and time of the batch can repeat it; Spark finds them without a shuffle of the
    # stored rows while the batch is small. Repeated ones collapse map-side, so a row stored very many times
    # does not load one task of the anti-join.
    stored = stored.select(*STORED_EVENT_COLUMNS).join(batch.select("user_id", "event_time"), ["user_id", "event_time"], "left_semi")
    stored = stored.select(*STORED_EVENT_COLUMNS).distinct()
    stored = stored.select(*[F.col(c).alias(f"_s_{c}") for c in STORED_EVENT_COLUMNS])
    same = [batch[c].eqNullSafe(stored[f"_s_{c}"]) for c in STORED_EVENT_COLUMNS]
    cond = same[0]
    for s in same[1:]:
        cond = cond & s
    return batch.join(stored, cond, "left_anti")


def rows_to_add(store: EventStore, late_raw: DataFrame) -> DataFrame:
    """The late rows that ``store`` does not hold yet, under the load rules.

    Only stored partitions of the batch's own event dates are compared; the list of dates is bounded by the
    calendar span of the batch.
    """
    batch = apply_load_rules(late_raw)
    dates = [r[0] for r in batch.select(F.to_date("event_time")).distinct().collect()]
    return materialize(new_rows(store.events_on(dates), batch))


def merge_late_batch(store: EventStore, late_raw: DataFrame) -> DataFrame:
    """Append to ``store`` the late rows it does not hold yet and return them."""
    delta = rows_to_add(store, late_raw)
    store.write_events(delta, mode="append")
    return delta


# DuckDB statement of the stored events table.
LOAD_EVENT_STORE_SQL = """
SELECT user_id, event_name, event_time, product_id, coalesce(revenue_cents, 0) AS revenue_cents
FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""

# DuckDB statement of the stored events after merging the late batch.
LATE_EVENTS_MERGE_SQL = f"""
WITH s AS ({LOAD_EVENT_STORE_SQL}),
l AS (
  SELECT DISTINCT user_id, event_name, event_time, product_id, coalesce(revenue_cents, 0) AS revenue_cents
  FROM late_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT * FROM s
UNION ALL
SELECT * FROM l WHERE NOT EXISTS (
  SELECT 1 FROM s
  WHERE s.user_id IS NOT DISTINCT FROM l.user_id AND s.event_name IS NOT DISTINCT FROM l.event_name
    AND s.event_time IS NOT DISTINCT FROM l.event_time AND s.product_id IS NOT DISTINCT FROM l.product_id
    AND s.revenue_cents IS NOT DISTINCT FROM l.revenue_cents
)
"""
