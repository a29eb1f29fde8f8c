"""Runnable jobs: each takes a Spark session and the folder that holds the
``shop_events``, ``shop_users`` and ``late_events`` Parquet tables, and returns
the result as a lazy DataFrame (except where a job must write a table first).

These are the entry points a scheduler or notebook calls; the operators they
wire together live in ``shoplytics.operators``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.workspace import checkpoint_root, run_folder
from shoplytics.operators import activity, approx, churn, clustering, clv, engagement, experiment, funnel, guardrails, north_star, quality, retention, revenue, rfm, visits
from shoplytics.operators import anchor as anchor_ops
from shoplytics.plans import incremental, reports
from shoplytics.sources.events import (
    EVENTS_TABLE,
    LATE_EVENTS_TABLE,
    USERS_TABLE,
    apply_load_rules,
    is_accepted,
    read_events,
    read_raw_events,
    read_users,
    table_path,
)
from shoplytics.sources.store import EventStore, merge_late_batch
from shoplytics.streaming import ingest, maintained, steps
from shoplytics.streaming.marks import MarkReport, maintain
from shoplytics.streaming.source import run_to_end, table_stream


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, EVENTS_TABLE))


def raw_events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, EVENTS_TABLE))


def users_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, USERS_TABLE))


# --- anchor -----------------------------------------------------------------


def analysis_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return anchor_ops.analysis_anchor(events_of(spark, data_dir))


# --- funnel -----------------------------------------------------------------


def funnel_user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_user_stages(events_of(spark, data_dir))


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_overall(funnel.funnel_user_stages(events_of(spark, data_dir)))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = funnel.funnel_user_stages(events_of(spark, data_dir))
    return funnel.funnel_by_dimension(stages, users_of(spark, data_dir), "device")


def funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = funnel.funnel_user_stages(events_of(spark, data_dir))
    return funnel.funnel_by_dimension(stages, users_of(spark, data_dir), "country")


def funnel_by_signup_week(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = funnel.funnel_user_stages(events_of(spark, data_dir))
    return funnel.funnel_by_signup_week(stages, users_of(spark, data_dir))


def funnel_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_weekly_trend(funnel.funnel_user_stages(events_of(spark, data_dir)))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.product_funnel(events_of(spark, data_dir))


def funnel_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_time_to_purchase(funnel_user_stages(spark, data_dir), users_of(spark, data_dir))


def mobile_gap_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.mobile_gap_adjusted(funnel_user_stages(spark, data_dir), users_of(spark, data_dir))


# --- visits and purchase gaps -------------------------------------------------


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.user_sessions(events_of(spark, data_dir))


def visit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works on the raw log: only rows that are equal in every column are repeated deliveries."""
    return visits.visit_transitions(raw_events_of(spark, data_dir).filter(is_accepted()))


def purchase_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.purchase_gap_trend(events_of(spark, data_dir))


# --- activity ---------------------------------------------------------------


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_active_days(events_of(spark, data_dir))


def user_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_active_weeks(events_of(spark, data_dir))


def power_user_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.power_user_curve(events_of(spark, data_dir), days=28)


def power_user_curve_l7(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.power_user_curve(events_of(spark, data_dir), days=7)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_kpis(events_of(spark, data_dir))


# --- retention --------------------------------------------------------------


def signup_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.signup_cohort_sizes(users_of(spark, data_dir))


def retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_weekly(events_of(spark, data_dir), users_of(spark, data_dir))


def retention_weekly_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_weekly_censored(events_of(spark, data_dir), users_of(spark, data_dir))


def retention_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_by_dimension(events_of(spark, data_dir), users_of(spark, data_dir), "device")


def week4_retention_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.week4_retention_guardrail(retention_weekly_censored(spark, data_dir))


def retention_curve_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_curve_pooled(retention_weekly_censored(spark, data_dir))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_revenue_curve(events_of(spark, data_dir), users_of(spark, data_dir))


def retention_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_survival(events_of(spark, data_dir), users_of(spark, data_dir))


def retention_experiment_cuped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events name no experiment, so odd user ids stand in for the treatment."""
    return experiment.retention_experiment(events_of(spark, data_dir), F.col("user_id") % 2 != 0)


# --- churn ------------------------------------------------------------------


def churn_prediction_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast churn, write the forecast and its quality on the known span to a run folder, and return the forecast."""
    forecast = churn.churn_forecast(events_of(spark, data_dir))
    folder = run_folder(spark, "churn")
    reports.Report("churn_prediction", forecast.users, {"churn_quality": forecast.quality}).write(folder)
    return spark.read.parquet(f"{folder}/churn_prediction")


def churn_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = kmeans_segments(spark, data_dir)
    return churn.churn_by_cluster(churn_prediction_28d(spark, data_dir), segments, clustering.label_clusters(segments))


def reengagement_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.reengagement_targets(churn_prediction_28d(spark, data_dir), events_of(spark, data_dir), rfm_scores(spark, data_dir))


# --- weekly buyers ----------------------------------------------------------


def wpau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return north_star.wpau_daily(events_of(spark, data_dir))


def wpau_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return north_star.latest_rows(north_star.wpau_daily(events_of(spark, data_dir)), 14)


def wpau_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return north_star.wpau_decomposition(events_of(spark, data_dir))


def wau_new_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return north_star.wau_new_returning(events_of(spark, data_dir))


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return north_star.conversion_drivers(events_of(spark, data_dir))


def wpau_revenue_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return north_star.wpau_revenue_weighted_daily(events_of(spark, data_dir))


def wpau_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return north_star.wpau_revenue_correlation(north_star.wpau_revenue_weighted_daily(events_of(spark, data_dir)))


def north_star_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.north_star_review(events_of(spark, data_dir))


def north_star_gaming_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.gaming_alerts(events_of(spark, data_dir))


def refund_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the tables ``orders`` and ``lineitem`` of the folder."""
    tables = [spark.read.parquet(table_path(data_dir, name)) for name in ("orders", "lineitem")]
    return guardrails.refund_guardrail(*tables)


# --- RFM and revenue --------------------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(events_of(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(events_of(spark, data_dir)))


def rfm_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_top_users(rfm_scores(spark, data_dir), 100)


def rfm_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_champions(rfm_scores(spark, data_dir))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_counts(rfm_scores(spark, data_dir))


def rfm_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    events = events_of(spark, data_dir)
    today = anchor_ops.anchor_date(events)
    return rfm.rfm_tenure(rfm.rfm_metrics(events, as_of=today), users_of(spark, data_dir), today)


def user_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.user_revenue_deciles(events_of(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_concentration(revenue.user_revenue_deciles(events_of(spark, data_dir)))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.approx_revenue_quantiles(events_of(spark, data_dir))


# --- data quality -----------------------------------------------------------


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes accepted rows and the quarantine apart, and returns the quarantine."""
    _, quarantine = quality.write_validated(raw_events_of(spark, data_dir), run_folder(spark, "validated-events"))
    return spark.read.parquet(quarantine)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_events(raw_events_of(spark, data_dir))


def event_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_name_variants(raw_events_of(spark, data_dir))


def event_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_quality_summary(raw_events_of(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_events(events_of(spark, data_dir), users_of(spark, data_dir))


# --- engagement segmentation ------------------------------------------------


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.engagement_features(events_of(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.standardize_features(engagement_features(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> clustering.Segmentation:
    return clustering.kmeans_segments(engagement_features(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_users(spark, data_dir).users


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_summary(kmeans_segments(spark, data_dir))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.label_clusters(kmeans_segments(spark, data_dir))


def champions_cluster_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.champions_cluster_spread(rfm_champions(spark, data_dir), kmeans_segments(spark, data_dir))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.kmeans_elbow(engagement_features(spark, data_dir))


def kmeans_silhouette_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.kmeans_silhouette_k(engagement_features(spark, data_dir))


def gmm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.gmm_segments(engagement_features(spark, data_dir))


def clv_bgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_bgnbd(events_of(spark, data_dir))


def clv_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_holdout_accuracy(events_of(spark, data_dir))


# --- approximate counts -----------------------------------------------------


def approx_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_dau(events_of(spark, data_dir))


def approx_wpau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_wpau_daily(events_of(spark, data_dir))


def approx_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_retention_weekly(events_of(spark, data_dir), users_of(spark, data_dir))


# --- stored tables, late batches and reports --------------------------------


def event_store(spark: SparkSession, data_dir: str) -> EventStore:
    """The one store that a session keeps for a data folder, in the session's own part of the shared checkpoint folder.

    Use ``EventStore`` and ``plans.reports`` directly for a store that outlives the session.
    """
    name = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    return EventStore(spark, f"{checkpoint_root(spark)}/event-store-{name}")


def store_events(spark: SparkSession, data_dir: str, root: str | None = None) -> EventStore:
    """Load the raw files under the load rules into a fresh event store."""
    raw = raw_events_of(spark, data_dir)
    users = users_of(spark, data_dir)
    store = EventStore(spark, root or run_folder(spark, "event-store"))
    store.replace(apply_load_rules(raw), users)
    return store


def load_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored events and users with the raw files under the load
    rules; returns the stored events."""
    return store_events(spark, data_dir, event_store(spark, data_dir).root).events()


def late_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events, append the late batch's new rows, return the merged table."""
    store = store_events(spark, data_dir)
    merge_late_batch(store, read_raw_events(spark, table_path(data_dir, LATE_EVENTS_TABLE)))
    return store.events()


def wpau_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events and their daily WPAU series, merge the late batch and
    restate only the report dates it can change; returns the refreshed series."""
    store = store_events(spark, data_dir)
    series = incremental.WpauSeries(spark, f"{store.root}/wpau_daily")
    series.replace(north_star.wpau_daily(store.events()))
    late = read_raw_events(spark, table_path(data_dir, LATE_EVENTS_TABLE))
    return incremental.refresh_wpau(store, series, late)


def _report(spark: SparkSession, data_dir: str, build) -> DataFrame:
    """Run a scheduled report over the stored tables, which are loaded first only if there are none yet, write all
    of its tables to a folder of this run and return the main one."""
    store = event_store(spark, data_dir)
    if not store.exists():
        store = store_events(spark, data_dir, store.root)
    report, folder = build(store), run_folder(spark, "reports")
    report.write(folder)
    return spark.read.parquet(f"{folder}/{report.name}")


def funnel_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, reports.funnel_retention_report)


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, reports.segmentation_report)


def north_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, reports.north_star_report)


# --- streaming ----------------------------------------------------------------
# Each job streams the folder's shop_events table to its end (available-now
# trigger) into a fresh run folder, then reads the maintained table.


def events_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into a stored table (repeats once, bad rows to
    quarantine) and return the stored table."""
    paths = ingest.IngestPaths(run_folder(spark, "events-ingest"))
    run_to_end(*ingest.ingest(table_stream(spark, data_dir, EVENTS_TABLE), paths))
    return spark.read.parquet(paths.events).select(*ingest.INGEST_KEY)


def _maintain(spark: SparkSession, data_dir: str, name: str, report: MarkReport) -> str:
    """Run a maintained report over the events to their end; returns the folder of its table."""
    root = run_folder(spark, name)
    run_to_end(maintain(table_stream(spark, data_dir, EVENTS_TABLE), report, f"{root}/table", f"{root}/_checkpoint"))
    return f"{root}/table"


def dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintained.read_dau(spark, _maintain(spark, data_dir, "dau-stream", maintained.dau_report()))


def wpau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintained.read_wpau(spark, _maintain(spark, data_dir, "wpau-stream", maintained.wpau_report()))


def retention_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    users = users_of(spark, data_dir)
    table = _maintain(spark, data_dir, "retention-stream", maintained.retention_report(users))
    return maintained.read_retention(spark, table, users)


def retention_stream_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    users = users_of(spark, data_dir)
    table = _maintain(spark, data_dir, "retention-stream", maintained.retention_report(users))
    return maintained.read_retention_censored(spark, table, users)


def funnel_stages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "funnel-stages-stream")
    run_to_end(steps.maintain_funnel(table_stream(spark, data_dir, EVENTS_TABLE), f"{root}/table", f"{root}/_checkpoint"))
    return steps.read_funnel_stages(spark, f"{root}/table")
