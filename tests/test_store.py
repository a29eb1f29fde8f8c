"""Stored tables: load rules, late-batch merge, incremental refresh, reports."""

import datetime as dt
import os
import tempfile

import pytest
from shop_data import data_root
from helpers import assert_same
from pyspark.errors import AnalysisException

from shoplytics.plans import incremental, jobs, reports
from shoplytics.sources.schemas import SchemaMismatch
from shoplytics.sources.store import LATE_EVENTS_MERGE_SQL, LOAD_EVENT_STORE_SQL, EventStore, merge_late_batch


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return f"{data_root()}/{request.param}"


def test_load_event_store(spark, data_dir):
    assert_same(jobs.load_event_store(spark, data_dir), LOAD_EVENT_STORE_SQL, data_dir)


def test_reports_read_the_one_store(spark, monkeypatch):
    d = f"{data_root()}/sf0.001"
    store = jobs.event_store(spark, d)
    assert not store.exists()
    first = jobs.north_star_report(spark, d).collect()
    assert store.exists()
    stored = jobs.load_event_store(spark, d).count()
    assert jobs.load_event_store(spark, d).count() == stored == store.events().count()
    monkeypatch.setattr(jobs, "store_events", lambda *_: 1 / 0)
    assert jobs.north_star_report(spark, d).collect() == first == jobs.wpau_recent(spark, d).collect()


def test_late_merge_and_rerun(spark, data_dir):
    store = jobs.store_events(spark, data_dir, tempfile.mkdtemp(prefix="store-"))
    late = jobs.read_raw_events(spark, f"{data_dir}/late_events.parquet")
    merge_late_batch(store, late)
    assert_same(store.events(), LATE_EVENTS_MERGE_SQL, data_dir)
    again = merge_late_batch(store, late)
    assert again.count() == 0
    assert_same(store.events(), LATE_EVENTS_MERGE_SQL, data_dir)


def test_incremental_refresh_equals_full_recompute(spark, data_dir):
    refreshed = jobs.wpau_incremental_refresh(spark, data_dir).collect()
    assert refreshed == jobs.north_star.wpau_daily(jobs.late_events_merge(spark, data_dir)).collect()


def test_refresh_stopped_after_the_merge_is_finished_by_the_next_run(spark, monkeypatch):
    d = f"{data_root()}/sf0.001"
    store = jobs.store_events(spark, d, tempfile.mkdtemp(prefix="store-"))
    series = incremental.WpauSeries(spark, f"{store.root}/wpau_daily")
    series.replace(jobs.north_star.wpau_daily(store.events()))
    late = jobs.read_raw_events(spark, f"{d}/late_events.parquet")
    for _ in range(2):
        with monkeypatch.context() as patch:
            patch.setattr(series, "overwrite_dates", lambda rows: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                incremental.refresh_wpau(store, series, late)
    refreshed = incremental.refresh_wpau(store, series, late).collect()
    assert refreshed == jobs.north_star.wpau_daily(store.events()).collect()


def test_incremental_refresh_rerun_changes_nothing(spark):
    d = f"{data_root()}/sf0.01"
    store = jobs.store_events(spark, d, tempfile.mkdtemp(prefix="store-"))
    series = incremental.WpauSeries(spark, f"{store.root}/wpau_daily")
    series.replace(jobs.north_star.wpau_daily(store.events()))
    late = jobs.read_raw_events(spark, f"{d}/late_events.parquet")
    first = [tuple(r) for r in incremental.refresh_wpau(store, series, late).collect()]
    second = [tuple(r) for r in incremental.refresh_wpau(store, series, late).collect()]
    assert first == second


def test_affected_dates_cover_seven_days():
    days = incremental.affected_report_dates([dt.date(2025, 1, 1)])
    assert days == [dt.date(2025, 1, i) for i in range(1, 8)]


def test_reports_write_all_their_tables(spark):
    d = f"{data_root()}/sf0.001"
    store = jobs.store_events(spark, d, tempfile.mkdtemp(prefix="store-"))
    builds = {
        reports.funnel_retention_report: {"funnel_overall", "retention_weekly", "funnel_by_device"},
        reports.segmentation_report: {"rfm_top_users"},
        reports.north_star_report: {"wpau_recent"},
    }
    for build, names in builds.items():
        report, folder = build(store), tempfile.mkdtemp(prefix="report-")
        report.write(folder)
        written = set(os.listdir(folder))
        assert names <= written, written
        for name in written:
            expected = getattr(jobs, name)(spark, d)
            stored = spark.read.parquet(f"{folder}/{name}").select(*expected.columns)
            if name not in ("label_clusters", "cluster_summary", "kmeans_segments"):
                assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect())), name


def test_reports_fail_without_tables(spark):
    empty = EventStore(spark, tempfile.mkdtemp(prefix="no-store-"))
    for build in (reports.funnel_retention_report, reports.segmentation_report, reports.north_star_report):
        with pytest.raises(AnalysisException):
            build(empty)


def test_wrong_column_type_fails_before_writing(spark):
    root = tempfile.mkdtemp(prefix="bad-")
    # Made-up rows for the test: revenue_cents arrives as a string.
    bad = spark.createDataFrame(
        [(1, "purchase", dt.datetime(2025, 1, 1), 1, "100")],
        "user_id bigint, event_name string, event_time timestamp_ntz, product_id bigint, revenue_cents string",
    )
    users = spark.createDataFrame([(1, dt.date(2025, 1, 1), "US", "mobile")], "user_id bigint, signup_date date, country string, device string")
    store = EventStore(spark, root)
    with pytest.raises(SchemaMismatch):
        store.replace(bad, users)
    with pytest.raises(AnalysisException):
        store.events()


def test_validation_splits_every_row_once(spark, data_dir):
    from shoplytics.operators import quality

    raw = jobs.raw_events_of(spark, data_dir)
    accepted, quarantine = quality.write_validated(raw, tempfile.mkdtemp(prefix="validated-"))
    a, q = spark.read.parquet(accepted), spark.read.parquet(quarantine)
    assert a.count() + q.count() == raw.count()
    assert a.columns == raw.columns and q.columns == raw.columns + ["reason"]
    assert a.filter("user_id IS NULL OR event_time IS NULL").count() == 0
    assert a.exceptAll(raw.filter("user_id IS NOT NULL AND event_time IS NOT NULL")).count() == 0


def test_trailing_windows_prune_stored_partitions(spark):
    from shoplytics.operators import activity, north_star

    d = f"{data_root()}/sf0.01"
    store = jobs.store_events(spark, d, tempfile.mkdtemp(prefix="store-"))
    with_date, plain = store.events(with_date=True), store.events()
    curve = activity.power_user_curve(with_date, 28)
    plan = curve._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(curve.collect()) == sorted(activity.power_user_curve(plain, 28).collect())
    assert north_star.wpau_decomposition(with_date).collect() == north_star.wpau_decomposition(plain).collect()
    assert sorted(jobs.engagement.engagement_features(with_date).collect()) == sorted(
        jobs.engagement.engagement_features(plain).collect()
    )


def test_anchor_from_latest_partition(spark):
    from shoplytics.operators import anchor

    d = f"{data_root()}/odd"
    store = jobs.store_events(spark, d, tempfile.mkdtemp(prefix="store-"))
    assert anchor.anchor_time(store.events(with_date=True)) == anchor.anchor_time(store.events())


def test_missing_column_fails_before_anything_is_written(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    raw = jobs.raw_events_of(spark, f"{data_root()}/sf0.001").drop("client_context")
    raw.write.mode("overwrite").parquet(f"{folder}/shop_events.parquet")
    jobs.users_of(spark, f"{data_root()}/sf0.001").write.mode("overwrite").parquet(f"{folder}/shop_users.parquet")
    root = tempfile.mkdtemp(prefix="store-")
    with pytest.raises(SchemaMismatch, match="client_context"):
        jobs.store_events(spark, folder, root)
    with pytest.raises(AnalysisException):
        EventStore(spark, root).events()
