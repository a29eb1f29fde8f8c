"""Weekly purchasing active users (WPAU) and the metrics around it.

WPAU for a report date d counts distinct buyers with a purchase dated d−6..d;
report dates are the dates with any event. Instead of a range join of dates
against purchases, a buyer enters the count on a purchase date and leaves it seven
dates later, or on the next purchase date if that comes first. Entries and exits are
added up per date; their running sum over the calendar is the count. The two-week reports (decomposition, new vs returning, conversion
drivers) read only the last fourteen dates, bounded by a literal that reaches
the Parquet scan, and pre-aggregate to one row per (period, user).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import CART, PURCHASE, date_literal, event_date, ntz_literal, pct
from shoplytics.operators.anchor import anchor_date

PERIODS = ("this_week", "prev_week")


def report_dates(events: DataFrame) -> DataFrame:
    """Distinct dates with any kept event."""
    return events.select(event_date().alias("report_date")).distinct()


def buyer_changes(purchases: DataFrame, days: int) -> DataFrame:
    """How the number of distinct buyers in the trailing ``days`` dates changes at each ``report_date``.

    ``purchases`` has ``user_id`` and the purchase date ``d``; a user has at most one row per date in the window.
    """
    later = F.lead("d").over(Window.partitionBy("user_id").orderBy("d"))
    stays = purchases.select("user_id", "d").distinct().select("d", F.least(F.date_add("d", days), later).alias("leaves"))
    changes = F.array(
        F.struct(F.col("d").alias("report_date"), F.lit(1).alias("wpau")),
        F.struct(F.col("leaves").alias("report_date"), F.lit(-1).alias("wpau")),
    )
    return stays.select(F.explode(changes).alias("c")).select("c.*")


def running_sums(events: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``report_date`` and the sum of all changes up to it, for every date with activity."""
    dates = report_dates(events).withColumn("_reported", F.lit(True))
    per_date = changes.unionByName(dates, allowMissingColumns=True).groupBy("report_date").agg(
        F.bool_or("_reported").alias("_reported"), *[F.sum(c).alias(c) for c in columns]
    )
    # One row per date, so the running sums are over a small table.
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in columns]
    return per_date.select("report_date", "_reported", *sums).filter("_reported").drop("_reported").orderBy("report_date")


def wpau_revenue_weighted_daily(events: DataFrame, days: int = 7) -> DataFrame:
    """Per report date: distinct buyers and purchase revenue in the trailing
    ``days`` dates."""
    purchases = events.filter(F.col("event_name") == PURCHASE).select(
        "user_id", event_date().alias("d"), "revenue_cents"
    )
    cents = purchases.groupBy("d").agg(F.sum("revenue_cents").alias("cents"))
    revenue = cents.select(F.col("d").alias("report_date"), F.col("cents").alias("weekly_revenue_cents")).union(
        cents.select(F.date_add("d", days), -F.col("cents"))
    )
    changes = buyer_changes(purchases, days).unionByName(revenue, allowMissingColumns=True)
    return running_sums(events, changes, ["wpau", "weekly_revenue_cents"])


def wpau_daily(events: DataFrame, days: int = 7) -> DataFrame:
    """Distinct buyers in the trailing ``days`` dates, for every date with activity."""
    purchases = events.filter(F.col("event_name") == PURCHASE).select("user_id", event_date().alias("d"))
    return running_sums(events, buyer_changes(purchases, days), ["wpau"])


def latest_rows(series: DataFrame, n: int = 14, order_col: str = "report_date") -> DataFrame:
    """The ``n`` rows with the latest ``order_col``, in ascending order (a
    distributed top-k, then a sort of at most ``n`` rows)."""
    return series.orderBy(F.col(order_col).desc()).limit(n).orderBy(order_col)


def wpau_revenue_correlation(weighted: DataFrame) -> DataFrame:
    """Pearson correlation of WPAU and weekly revenue over all report dates;
    null with fewer than two rows or a constant column."""
    stats = weighted.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.corr(F.col("wpau").cast("double"), F.col("weekly_revenue_cents").cast("double")).alias("r"),
        F.stddev_pop("wpau").alias("sw"),
        F.stddev_pop("weekly_revenue_cents").alias("sr"),
    )
    valid = (F.col("n_days") >= 2) & (F.col("sw") > 0) & (F.col("sr") > 0)
    return stats.select("n_days", F.when(valid, F.col("r")).alias("correlation"))


def _periods_frame(spark) -> DataFrame:
    return spark.createDataFrame([(p, i) for i, p in enumerate(PERIODS)], "period string, _ord int")


def tag_periods(events: DataFrame, today: dt.date | None, days: int = 7) -> DataFrame:
    """Kept events of the latest two ``days``-date periods, tagged ``this_week``
    or ``prev_week``; the lower bound is a literal pushed to the scan."""
    if today is None:
        return events.filter(F.lit(False)).withColumn("period", F.lit(None).cast("string"))
    start = today - dt.timedelta(days=2 * days - 1)
    split = today - dt.timedelta(days=days - 1)
    d = event_date()
    recent = events.filter(F.col("event_time") >= ntz_literal(dt.datetime.combine(start, dt.time())))
    recent = recent.filter(d <= date_literal(today))
    if "event_date" in events.columns:
        recent = recent.filter(F.col("event_date").between(date_literal(start), date_literal(today)))
    return recent.withColumn("period", F.when(d >= date_literal(split), "this_week").otherwise("prev_week"))


def _per_period(spark, agg: DataFrame, zero_cols: list[str]) -> DataFrame:
    joined = _periods_frame(spark).join(agg, "period", "left")
    return joined.select(
        "period", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in zero_cols], "_ord"
    )


def wpau_decomposition(events: DataFrame, days: int = 7, as_of: dt.date | None = None) -> DataFrame:
    """WAU, WPAU and purchase conversion for this week and the week before."""
    today = anchor_date(events) if as_of is None else as_of
    per_user = tag_periods(events, today, days).groupBy("period", "user_id").agg(
        F.bool_or(F.col("event_name") == PURCHASE).alias("bought")
    )
    agg = per_user.groupBy("period").agg(
        F.count(F.lit(1)).alias("wau"), F.count_if("bought").alias("wpau")
    )
    out = _per_period(events.sparkSession, agg, ["wau", "wpau"])
    return out.select(
        "period", "wau", "wpau", pct("wpau", "wau").alias("purchase_conversion_pct"), "_ord"
    ).orderBy("_ord").drop("_ord")


def wau_new_returning(events: DataFrame, days: int = 7, as_of: dt.date | None = None) -> DataFrame:
    """Weekly users of the two latest periods split by whether their first event
    ever falls in that period."""
    today = anchor_date(events) if as_of is None else as_of
    tagged = tag_periods(events, today, days).select("period", "user_id").distinct()
    first_seen = events.groupBy("user_id").agg(F.min(event_date()).alias("first_seen"))
    bounds = _periods_frame(events.sparkSession).select(
        "period",
        F.when(F.col("_ord") == 0, F.lit(days - 1)).otherwise(F.lit(2 * days - 1)).alias("_lo"),
        F.when(F.col("_ord") == 0, F.lit(0)).otherwise(F.lit(days)).alias("_hi"),
    )
    if today is None:
        is_new = F.lit(False)
    else:
        t = date_literal(today)
        is_new = (F.col("first_seen") >= F.date_sub(t, F.col("_lo"))) & (F.col("first_seen") <= F.date_sub(t, F.col("_hi")))
    joined = tagged.join(first_seen, "user_id", "inner").join(F.broadcast(bounds), "period")
    agg = joined.groupBy("period").agg(F.count(F.lit(1)).alias("wau"), F.count_if(is_new).alias("new_users"))
    out = _per_period(events.sparkSession, agg, ["wau", "new_users"])
    return out.select(
        "period", "wau", "new_users", (F.col("wau") - F.col("new_users")).alias("returning_users"), "_ord"
    ).orderBy("_ord").drop("_ord")


def conversion_drivers(events: DataFrame, days: int = 7, as_of: dt.date | None = None) -> DataFrame:
    """Share of weekly users who start a cart and share of cart starters who pay,
    for the two latest periods."""
    today = anchor_date(events) if as_of is None else as_of
    per_user = tag_periods(events, today, days).groupBy("period", "user_id").agg(
        F.bool_or(F.col("event_name") == CART).alias("carted"),
        F.bool_or(F.col("event_name") == PURCHASE).alias("bought"),
    )
    agg = per_user.groupBy("period").agg(
        F.count(F.lit(1)).alias("wau"),
        F.count_if("carted").alias("cart_users"),
        F.count_if(F.col("carted") & F.col("bought")).alias("carted_buyers"),
    )
    out = _per_period(events.sparkSession, agg, ["wau", "cart_users", "carted_buyers"])
    return out.select(
        "period",
        "wau",
        "cart_users",
        "carted_buyers",
        pct("cart_users", "wau").alias("pct_cart_start"),
        pct("carted_buyers", "cart_users").alias("pct_cart_to_pay"),
        "_ord",
    ).orderBy("_ord").drop("_ord")
