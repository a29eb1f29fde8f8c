"""What one user did over time: visits to the shop, and the gaps between purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, STEP_NAMES, VIEW, date_literal, event_date
from shoplytics.functions.repeats import drop_copies
from shoplytics.operators.anchor import anchor_date

SESSION_GAP = "90 minutes"


def _number_sessions(rows: DataFrame, keys: list[str], start: str, end: str, gap: str) -> DataFrame:
    """``rows`` with ``session``, which counts up where ``start`` is more than ``gap`` after the ``end`` before it."""
    in_time = Window.partitionBy(*keys).orderBy(start)
    before = F.lag(end).over(in_time)
    begins = before.isNull() | (F.col(start) > before + F.expr(f"INTERVAL {gap}"))
    return rows.withColumn("_begins", begins.cast("int")).withColumn("session", F.sum("_begins").over(in_time))


def user_sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """One row per visit: a user's events without a pause of more than ``gap``.

    Events within one stretch of ``gap`` always belong together, so they are first
    added up per stretch, partly within each task, and no task sorts an account's events.
    Neighbouring stretches are then joined; a user has at most a few of them a day.
    """
    bought = F.col("event_name") == PURCHASE
    parts = events.groupBy("user_id", F.window("event_time", gap).alias("stretch")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(F.col("event_name") == VIEW).alias("views"),
        F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, F.coalesce("revenue_cents", F.lit(0))).otherwise(0)).alias("revenue_cents"),
    )
    whole = _number_sessions(parts.drop("stretch"), ["user_id"], "session_start", "session_end", gap)
    return (
        whole.groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("events", "views", "purchases", "revenue_cents")],
        )
        .drop("session")
    )


def visit_transitions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """How often each action follows another within a visit, its share of all that follows, and the mean seconds between them.

    A null ``from_event`` is the start of a visit, a null ``to_event`` its end. Repeated rows of ``events`` count
    once. At the same instant the funnel steps come first, in funnel order, then other actions by name.

    Events are put in order within stretches of ``gap`` only; then the last event of each stretch meets the first one of
    the user's next stretch. So no task sorts all events of a busy account.
    """
    steps = F.array(*[F.lit(name) for name in STEP_NAMES])
    place = F.coalesce(F.nullif(F.array_position(steps, F.col("event_name")), F.lit(0)), F.lit(len(STEP_NAMES) + 1))
    rows = drop_copies(events).select(
        "user_id",
        F.window("event_time", gap)["start"].alias("stretch"),
        F.struct(F.col("event_time").alias("time"), place.alias("place"), F.col("event_name").alias("name")).alias("event"),
    )
    # Both steps below need the rows of a stretch together, so they are moved once.
    rows = rows.repartition("user_id", "stretch")
    following = F.lead("event").over(Window.partitionBy("user_id", "stretch").orderBy("event"))
    inside = rows.select(F.col("event").alias("a"), following.alias("b")).filter("b IS NOT NULL")

    stretches = rows.groupBy("user_id", "stretch").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    in_time = Window.partitionBy("user_id").orderBy("stretch")
    edges = stretches.select("first", "last", F.lag("last").over(in_time).alias("before"), F.lead("first").over(in_time).alias("after"))

    def pauses(earlier: str, later: str) -> Column:
        return F.col(earlier).isNull() | F.col(later).isNull() | (F.col(f"{later}.time") > F.col(f"{earlier}.time") + F.expr(f"INTERVAL {gap}"))

    across = edges.select(F.when(~pauses("before", "first"), F.col("before")).alias("a"), F.col("first").alias("b"))
    ends = edges.filter(pauses("last", "after")).select(F.col("last").alias("a"), F.lit(None).alias("b"))
    micros = F.timestamp_diff("MICROSECOND", F.col("a.time"), F.col("b.time"))
    pairs = inside.union(across).union(ends).groupBy(F.col("a.name").alias("from_event"), F.col("b.name").alias("to_event"))
    counted = pairs.agg(F.count("*").alias("transitions"), F.sum(micros).alias("micros"))
    # One row per pair of actions, so the totals are over a small table.
    total = F.sum("transitions").over(Window.partitionBy("from_event"))
    return counted.select(
        "from_event",
        "to_event",
        "transitions",
        (100 * F.col("transitions") / total).alias("share_pct"),
        (F.col("micros") / F.col("transitions") / 1_000_000).alias("mean_seconds"),
    )


def purchase_gap_trend(events: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per buyer: purchase days, the mean gap between them, and whether gaps grow or shrink.

    ``gap_slope`` is the least-squares slope of the gaps in days against their number. Its
    sign comes from whole numbers, so equal gaps are always steady.
    """
    today = anchor_date(events) if as_of is None else as_of
    days = events.filter(F.col("event_name") == PURCHASE).select("user_id", event_date().alias("day")).distinct()
    in_time = Window.partitionBy("user_id").orderBy("day")
    gaps = days.select(
        "user_id", "day", F.datediff("day", F.lag("day").over(in_time)).alias("gap"), (F.row_number().over(in_time) - 1).alias("i")
    )
    buyers = gaps.groupBy("user_id").agg(
        F.count("*").alias("purchase_days"),
        F.max("day").alias("last"),
        F.count("gap").alias("m"),
        F.sum("gap").alias("sum_gap"),
        F.sum(F.col("gap") * F.col("i")).alias("sum_product"),
        F.sum("i").alias("sum_i"),
        F.sum(F.col("i") * F.col("i")).alias("sum_square"),
    )
    rise = F.col("m") * F.col("sum_product") - F.col("sum_i") * F.col("sum_gap")
    spread = F.col("m") * F.col("sum_square") - F.col("sum_i") * F.col("sum_i")
    anchor = date_literal(today) if today is not None else F.lit(None).cast("date")
    trend = F.when(rise > 0, "growing").when(rise < 0, "shrinking").otherwise("steady")
    return buyers.select(
        "user_id",
        "purchase_days",
        F.datediff(anchor, "last").cast("long").alias("recency_days"),
        F.try_divide("sum_gap", "m").alias("mean_gap_days"),
        F.try_divide(rise, spread).alias("gap_slope"),
        F.when(F.col("m") >= 2, trend).alias("trend"),
    )
