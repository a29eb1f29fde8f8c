"""Results do not depend on the session time zone (timestamps are naive)."""

import pytest
from shop_data import data_root
from helpers import spark_rows

from shoplytics.plans import jobs

JOBS = [
    jobs.funnel_user_stages,
    jobs.retention_weekly_censored,
    jobs.power_user_curve,
    jobs.wpau_decomposition,
    jobs.daily_kpis,
    jobs.rfm_metrics,
    jobs.event_quality_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_time_zone(spark, job):
    d = f"{data_root()}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(spark_rows(job(spark, d)), key=str)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = sorted(spark_rows(job(spark, d)), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == pacific
