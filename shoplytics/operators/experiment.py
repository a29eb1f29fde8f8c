"""Read-out of an experiment on active days, with the part that earlier activity explains taken out (CUPED)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.activity import active_date_windows


def retention_experiment(events: DataFrame, treated: Column, days: int = 28, as_of: dt.datetime | None = None) -> DataFrame:
    """Difference in active days between users in treatment and control, plain and adjusted, with standard errors.

    ``treated`` tells a user's arm from ``user_id``. Users active in the ``days`` days before the experiment take part; their
    active dates then (x) explain part of those during the last ``days`` days (y), which is taken out of y.
    All comes from counts, means and variances, so one aggregation is enough. Undefined values are null.
    """
    spans = active_date_windows(events, 2, days, as_of).filter("dates_1 IS NOT NULL")
    x, y = F.bit_count("dates_1").cast("double"), F.coalesce(F.bit_count("dates_0"), F.lit(0)).cast("double")
    users = spans.select(treated.alias("treated"), x.alias("x"), y.alias("y"))

    def moments(name: str, arm: Column) -> list[Column]:
        own_x, own_y = F.when(arm, F.col("x")), F.when(arm, F.col("y"))
        return [
            F.count(own_x).alias(f"n_{name}"), F.avg(own_x).alias(f"x_{name}"), F.avg(own_y).alias(f"y_{name}"),
            F.var_samp(own_x).alias(f"xx_{name}"), F.var_samp(own_y).alias(f"yy_{name}"), F.covar_samp(own_x, own_y).alias(f"xy_{name}"),
        ]

    sums = users.agg(
        *moments("treatment", F.col("treated")), *moments("control", ~F.col("treated")), *moments("all", F.lit(True))
    ).withColumn("theta", F.coalesce(F.try_divide("xy_all", "xx_all"), F.lit(0.0)))
    theta = F.col("theta")

    def variance(name: str) -> Column:
        adjusted = F.col(f"yy_{name}") + theta * theta * F.col(f"xx_{name}") - 2 * theta * F.col(f"xy_{name}")
        return F.when(adjusted < 0, 0.0).otherwise(adjusted)

    def error(of_treatment: Column, of_control: Column) -> Column:
        return F.sqrt(F.try_divide(of_treatment, F.col("n_treatment")) + F.try_divide(of_control, F.col("n_control")))

    difference = F.col("y_treatment") - F.col("y_control")
    return sums.select(
        "n_treatment",
        "n_control",
        difference.alias("difference"),
        error(F.col("yy_treatment"), F.col("yy_control")).alias("standard_error"),
        (difference - theta * (F.col("x_treatment") - F.col("x_control"))).alias("adjusted_difference"),
        error(variance("treatment"), variance("control")).alias("adjusted_standard_error"),
        (1 - F.try_divide(variance("all"), F.col("yy_all"))).alias("variance_reduction"),
    )
