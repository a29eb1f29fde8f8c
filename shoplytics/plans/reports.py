"""The three scheduled reports over the stored tables.

Each report opens the stored tables read-only and fails before producing
anything when a table is missing. The main result is returned; the companion
results of the same run are returned alongside and, when an output folder is
given, written there as Parquet tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shoplytics.operators import activity, clustering, engagement, funnel, north_star, retention, revenue, rfm
from shoplytics.sources.store import EventStore


@dataclass
class Report:
    """A report's main table (``name``) and its companion tables."""

    name: str
    main: DataFrame
    parts: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, folder: str) -> None:
        """Write every table of the report under ``folder``, one Parquet table
        per name, replacing that report's tables from an earlier run."""
        root = folder.rstrip("/")
        for name, df in {self.name: self.main, **self.parts}.items():
            df.write.mode("overwrite").parquet(f"{root}/{name}")


def _open(store: EventStore, with_users: bool):
    """Resolve the stored tables; reading a missing table raises here, before
    any report is computed. The date partition column comes along so trailing
    windows skip old partitions."""
    events = store.events(with_date=True)
    users = store.users() if with_users else None
    return events, users


def funnel_retention_report(store: EventStore) -> Report:
    """Overall funnel, with weekly cohort retention and the funnel by device."""
    events, users = _open(store, with_users=True)
    stages = funnel.funnel_user_stages(events)
    return Report(
        name="funnel_overall",
        main=funnel.funnel_overall(stages),
        parts={
            "retention_weekly": retention.retention_weekly(events, users),
            "funnel_by_device": funnel.funnel_by_dimension(stages, users, "device"),
        },
    )


def segmentation_report(store: EventStore) -> Report:
    """Top RFM users, with the power-user curve, revenue concentration and named
    k-means engagement segments."""
    events, _ = _open(store, with_users=False)
    segments = clustering.kmeans_segments(engagement.engagement_features(events)).users
    return Report(
        name="rfm_top_users",
        main=rfm.rfm_top_users(rfm.rfm_scores(rfm.rfm_metrics(events)), 100),
        parts={
            "power_user_curve": activity.power_user_curve(events, 28),
            "revenue_concentration": revenue.revenue_concentration(revenue.user_revenue_deciles(events)),
            "label_clusters": clustering.label_clusters(segments),
        },
    )


def north_star_report(store: EventStore) -> Report:
    """The latest 14 rows of the daily WPAU series (computed over all history
    first), with the this-week versus last-week decomposition."""
    events, _ = _open(store, with_users=False)
    return Report(
        name="wpau_recent",
        main=north_star.latest_rows(north_star.wpau_daily(events), 14),
        parts={"wpau_decomposition": north_star.wpau_decomposition(events)},
    )
