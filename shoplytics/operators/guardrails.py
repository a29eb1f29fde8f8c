"""Guardrails of the weekly buyers metric: how well it was chosen, how it can be gamed, and what refunds leave of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.columns import PURCHASE, event_date, week_start
from shoplytics.operators.activity import daily_kpis
from shoplytics.operators.north_star import buyer_changes, running_sums, wpau_daily

CANDIDATES = ("dau", "revenue_cents", "aov_cents", "buyers", "wpau")
REFUND_LIMIT_PCT = 3
WEEK = 7


def north_star_review(events: DataFrame) -> DataFrame:
    """Per candidate metric: its noise from day to day, and its correlation with the revenue of this week and the next two.

    Only dates with activity on each of the 6 dates before and the 14 after them are reviewed. ``noise`` is the mean
    change from one day to the next relative to the metric's mean.
    """
    # One row per date, so the windows are over a small table.
    by_date = daily_kpis(events).join(wpau_daily(events).withColumnRenamed("report_date", "activity_date"), "activity_date")
    in_time = Window.orderBy(F.datediff("activity_date", F.lit("1970-01-01").cast("date")))

    def revenue(first: int, last: int) -> Column:
        return F.sum("revenue_cents").over(in_time.rangeBetween(first, last)).cast("double")

    weeks = {"same_week": revenue(1 - WEEK, 0), "next_week": revenue(1, WEEK), "second_week": revenue(WEEK + 1, 2 * WEEK)}
    before = {f"{c}_before": F.lag(c).over(in_time) for c in CANDIDATES}
    present = F.count("*").over(in_time.rangeBetween(1 - WEEK, 2 * WEEK))
    reviewed = by_date.withColumns(weeks | before | {"_present": present}).filter(F.col("_present") == 3 * WEEK)

    def review(name: str) -> Column:
        value = F.col(name).cast("double")

        def correlation(week: str) -> Column:
            known = F.when(value.isNotNull(), F.col(week))
            varies = (F.min(value) < F.max(value)) & (F.min(known) < F.max(known))
            return F.when(varies, F.corr(value, F.col(week))).alias(week)

        noise = F.try_divide(F.avg(F.abs(value - F.col(f"{name}_before"))), F.avg(value))
        return F.struct(
            F.lit(name).alias("metric"), F.count(name).alias("days"), noise.alias("noise"), *[correlation(w) for w in weeks]
        )

    return reviewed.agg(F.array(*[review(name) for name in CANDIDATES]).alias("metrics")).select(F.inline("metrics"))


def gaming_alerts(events: DataFrame) -> DataFrame:
    """Per date with activity: users, buyers, conversion and active days of its week, and signs of gaming against the week before.

    - ``low_intent_traffic``: more users, lower conversion and no more buyers, as after buying traffic.
    - ``forced_purchase``: fewer users, higher conversion and no more buyers.
    - ``activity_diverges``: active days per user and buyers move in opposite directions, as after notifications that
      wake users without sales.

    Alerts are null when the week before has no activity.
    """
    bought = F.bool_or(F.col("event_name") == PURCHASE).alias("bought")
    days = events.groupBy("user_id", event_date().alias("d")).agg(bought)
    per_date = days.groupBy("d").agg(F.count("*").alias("n"))
    user_days = per_date.select(F.col("d").alias("report_date"), F.col("n").alias("user_days")).union(
        per_date.select(F.date_add("d", WEEK), -F.col("n"))
    )
    changes = buyer_changes(days.filter("bought"), WEEK).unionByName(user_days, allowMissingColumns=True)
    changes = changes.unionByName(buyer_changes(days, WEEK).withColumnRenamed("wpau", "wau"), allowMissingColumns=True)
    names = ["wau", "wpau", "user_days"]
    # The same changes a week later add up to the counts of the week before.
    shifted = changes.select(F.date_add("report_date", WEEK).alias("report_date"), *[F.col(c).alias(f"{c}_before") for c in names])
    both = changes.unionByName(shifted, allowMissingColumns=True)
    weeks = running_sums(events, both, [*names, *[f"{c}_before" for c in names]])

    def moved(numerator: str, denominator: str | None = None) -> Column:
        """The sign of the change of a count, or of a ratio of counts."""
        if denominator is None:
            return F.signum(F.col(numerator) - F.col(f"{numerator}_before"))
        now = F.col(numerator) * F.col(f"{denominator}_before")
        return F.signum(now - F.col(f"{numerator}_before") * F.col(denominator))

    conversion, more_buyers = moved("wpau", "wau"), moved("wpau") > 0
    alerts = {
        "low_intent_traffic": (moved("wau") > 0) & (conversion < 0) & ~more_buyers,
        "forced_purchase": (moved("wau") < 0) & (conversion > 0) & ~more_buyers,
        "activity_diverges": moved("user_days", "wau") * moved("wpau") < 0,
    }
    return weeks.select(
        "report_date",
        "wau",
        "wpau",
        (F.col("wpau") / F.col("wau")).alias("conversion"),
        (F.col("user_days") / F.col("wau")).alias("active_days_per_user"),
        *[F.when(F.col("wau_before") > 0, alert).alias(name) for name, alert in alerts.items()],
    )


def refund_guardrail(orders: DataFrame, lines: DataFrame, limit_pct: int = REFUND_LIMIT_PCT) -> DataFrame:
    """Per week of order: purchases, the share refunded since, and the buyers who kept at least one purchase.

    Every order line is a purchase, refunded when its return flag is ``R``. Lines are counted per order and
    orders per buyer before they meet, so no busy order or buyer fills a task.
    """
    refunded = F.count_if(F.col("l_returnflag") == "R").alias("refunded")
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count("*").alias("purchases"), refunded)
    dated = orders.filter("o_orderdate IS NOT NULL AND o_custkey IS NOT NULL")
    dated = dated.select("o_orderkey", "o_custkey", week_start(F.to_date("o_orderdate")).alias("order_week"))
    sums = [F.sum(c).alias(c) for c in ("purchases", "refunded")]
    per_buyer = dated.join(per_order, "o_orderkey").groupBy("order_week", "o_custkey").agg(*sums)
    lasting = F.count_if(F.col("refunded") < F.col("purchases")).alias("lasting_buyers")
    weeks = per_buyer.groupBy("order_week").agg(*sums, F.count("*").alias("buyers"), lasting)
    return weeks.select(
        "order_week",
        "purchases",
        "refunded",
        (100 * F.col("refunded") / F.col("purchases")).alias("refund_rate_pct"),
        (100 * F.col("refunded") < limit_pct * F.col("purchases")).alias("within_limit"),
        "buyers",
        "lasting_buyers",
    ).orderBy("order_week")
