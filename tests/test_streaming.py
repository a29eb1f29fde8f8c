"""Streaming jobs end in the same tables as the batch jobs, whatever the batch
boundaries and across a stop and restart."""

import datetime as dt
import os
import tempfile
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import assert_same
from pyspark.sql import functions as F
from shop_data import data_root

from shoplytics.operators import activity, funnel
from shoplytics.plans import jobs
from shoplytics.sources.events import apply_load_rules
from shoplytics.sources.schemas import RAW_EVENT_SCHEMA, USER_SCHEMA
from shoplytics.streaming import ingest, maintained
from shoplytics.streaming.marks import MarkReport, MarkTable, covering, maintain
from shoplytics.streaming.source import event_stream, run_to_end
from shoplytics.streaming.steps import StepTable, funnel_steps, maintain_funnel, read_funnel_stages

DAU_SQL = f"SELECT activity_date, dau FROM ({activity.DAILY_KPIS_SQL}) ORDER BY activity_date"


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.events_stream_ingest, ingest.EVENTS_STREAM_INGEST_SQL),
        (jobs.dau_stream, DAU_SQL),
    ],
    ids=["ingest", "dau"],
)
def test_stream_job_matches_batch(spark, job, sql):
    d = f"{data_root()}/odd"
    assert_same(job(spark, d), sql, d)


@pytest.fixture(scope="module")
def several_files(spark):
    """A data folder whose tables are folders of Parquet files, with made-up events: a repeat, a late row and rows without a user or time."""
    root, day = tempfile.mkdtemp(prefix="several-files-"), dt.datetime(2025, 1, 6, 9)
    names = ["view_product", "add_to_cart", "checkout", "purchase"]
    times = [day + dt.timedelta(hours=13 * k) for k in range(40)]
    rows = [(k % 5 + 1, names[k // 5 % 4], t, 1, 100 * k, t, "app") for k, t in enumerate(times)]
    rows += [rows[3], (2, "purchase", day, 1, None, times[-1], None), (None, "search", day, 1, 0, day, "app"), (3, "search", None, 1, 0, day, "app")]
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).repartition(3).write.parquet(f"{root}/shop_events.parquet")
    users = [(user, dt.date(2025, 1, 6 + user), "DE", "ios") for user in range(1, 6)]
    spark.createDataFrame(users, USER_SCHEMA).write.parquet(f"{root}/shop_users.parquet")
    return root


def stored_once(spark, folder):
    return ingest.accepted_rows(jobs.raw_events_of(spark, folder)).distinct()


@pytest.mark.parametrize(
    "job,batch_job",
    [
        (jobs.dau_stream, jobs.daily_kpis),
        (jobs.events_stream_ingest, stored_once),
        (jobs.funnel_stages_stream, jobs.funnel_user_stages),
        (jobs.retention_stream, jobs.retention_weekly),
        (jobs.retention_stream_censored, jobs.retention_weekly_censored),
        (jobs.wpau_stream, jobs.wpau_daily),
    ],
)
def test_stream_jobs_read_tables_of_several_files(spark, several_files, job, batch_job):
    result = job(spark, several_files)
    expected = batch_job(spark, several_files).select(*result.columns)
    assert sorted(map(str, result.collect())) == sorted(map(str, expected.collect())) != []


def _write_chunks(folder, table, chunks, start):
    """Write chunks as files whose modification times follow arrival order."""
    for i in chunks:
        path = f"{folder}/chunk-{i:03d}.parquet"
        pq.write_table(table[i], path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


@pytest.fixture(scope="module")
def chunks():
    """The sf0.01 events (already in received_at order) split into 12 files."""
    table = pq.read_table(f"{data_root()}/sf0.01/shop_events.parquet")
    cuts = np.linspace(0, table.num_rows, 13).astype(int)
    return [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(12)]


def test_ingest_survives_stop_and_restart(spark, chunks):
    source = tempfile.mkdtemp(prefix="stream-src-")
    paths = ingest.IngestPaths(tempfile.mkdtemp(prefix="stream-out-"))
    _write_chunks(source, chunks, range(0, 5), 0)
    run_to_end(*ingest.start_ingest(spark, source, paths, max_files_per_trigger=2))
    _write_chunks(source, chunks, range(5, 12), 0)
    run_to_end(*ingest.start_ingest(spark, source, paths, max_files_per_trigger=3))
    d = f"{data_root()}/sf0.01"
    assert_same(spark.read.parquet(paths.events).select(*ingest.INGEST_KEY), ingest.EVENTS_STREAM_INGEST_SQL, d)
    quarantined = spark.read.parquet(paths.quarantine).count()
    assert quarantined == jobs.validate_events(spark, d).count()


@pytest.mark.parametrize(
    "build,read,job",
    [
        (partial(maintain, report=maintained.dau_report()), maintained.read_dau, jobs.daily_kpis),
        (partial(maintain, report=maintained.wpau_report()), maintained.read_wpau, jobs.wpau_daily),
        (maintain_funnel, read_funnel_stages, jobs.funnel_user_stages),
    ],
    ids=["dau", "wpau", "funnel_stages"],
)
def test_maintained_report_across_restart(spark, chunks, build, read, job):
    source = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-table-")
    _write_chunks(source, chunks, range(0, 6), 0)
    run_to_end(build(event_stream(spark, source, max_files_per_trigger=2), root=f"{root}/t", checkpoint=f"{root}/c"))
    _write_chunks(source, chunks, range(6, 12), 0)
    run_to_end(build(event_stream(spark, source, max_files_per_trigger=4), root=f"{root}/t", checkpoint=f"{root}/c"))
    table = read(spark, f"{root}/t")
    expected = job(spark, f"{data_root()}/sf0.01").select(*table.columns)
    assert sorted(map(str, table.collect())) == sorted(map(str, expected.collect()))


def test_funnel_stream_reanchors_on_an_earlier_view(spark):
    def batch(rows):
        # Made-up client events; received_at follows arrival order.
        return spark.createDataFrame(
            [(u, n, t, 1, 0, t + dt.timedelta(days=5), None) for u, n, t in rows], RAW_EVENT_SCHEMA
        )

    def d(day, h, m=0):
        return dt.datetime(2025, 1, day, h, m)

    source = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-table-")
    first = batch([(1, "view_product", d(2, 10)), (1, "add_to_cart", d(1, 10, 5)), (1, "checkout", d(2, 11))])
    second = batch([(1, "view_product", d(1, 10)), (1, "purchase", d(3, 9))])
    pq.write_table(pa.Table.from_pandas(first.toPandas()), f"{source}/b1.parquet", coerce_timestamps="us")
    def run():
        run_to_end(maintain_funnel(event_stream(spark, source, "*.parquet"), f"{root}/t", f"{root}/c"))

    run()
    after_first = read_funnel_stages(spark, f"{root}/t").first()
    assert (after_first.viewed_at, after_first.carted_at, after_first.checkout_at) == (d(2, 10), None, d(2, 11))
    pq.write_table(pa.Table.from_pandas(second.toPandas()), f"{source}/b2.parquet", coerce_timestamps="us")
    run()
    row = read_funnel_stages(spark, f"{root}/t").first()
    # The earlier view moves the window to [01-01 10:00, 01-02 10:00): the cart
    # enters it, the checkout and the purchase fall outside.
    assert (row.viewed_at, row.carted_at, row.checkout_at, row.purchased_at) == (d(1, 10), d(1, 10, 5), None, None)


def event_stream_files(spark, folder):
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(folder)


def test_merged_marks_hold_every_batch_once(spark):
    """Made-up marks in batches that overlap; three batches share a folder, and one batch is tried again."""
    for n in range(1, 200):
        spans = [(last - 3**level, last) for level, last in covering(n, 3)]
        assert spans[0][1] == n and spans[-1][0] == 0 and all(a[0] == b[1] for a, b in zip(spans, spans[1:], strict=False))
    report = MarkReport(lambda raw: raw, lambda new: new.groupBy("day").agg(F.count("*").alias("n")))
    table, marks = MarkTable(spark, tempfile.mkdtemp(prefix="marks-"), merged=3), set()
    for k in range(10):
        rows = [(user or None, dt.date(2025, 1, 1 + (user + k) % 3)) for user in range(k, k + 4)]
        batch = spark.createDataFrame(rows if k != 4 else [], "user_id long, day date")
        for _ in range(2 if k in (2, 5) else 1):
            table.add(report, batch, k)
        marks |= set(rows if k != 4 else [])
        counts = {r.day: r.n for r in table.counts().groupBy("day").agg(F.sum("n").alias("n")).collect()}
        assert counts == Counter(day for _, day in marks)


def test_ingest_keeps_rows_that_arrive_days_late(spark):
    """Made-up events: the second file is three days older and repeats a row of the first one."""
    def write(name, rows):
        table = spark.createDataFrame(rows, RAW_EVENT_SCHEMA).toPandas()
        pq.write_table(pa.Table.from_pandas(table), f"{source}/{name}.parquet", coerce_timestamps="us")

    source, paths = tempfile.mkdtemp(prefix="stream-src-"), ingest.IngestPaths(tempfile.mkdtemp(prefix="stream-out-"))
    days = [dt.datetime(2025, 1, d, 12) for d in (10, 11, 7)]
    events = [(k, "search", day, 1, 0, day, "app") for k, day in enumerate(days)]
    for name, rows in (("a", events[:2]), ("b", [events[2], events[2], events[0]]), ("c", [events[1]])):
        write(name, rows)
        run_to_end(*ingest.start_ingest(spark, source, paths))
    stored = spark.read.parquet(paths.events)
    assert sorted(r.user_id for r in stored.collect()) == [0, 1, 2]
    again = spark.createDataFrame(events[2:], RAW_EVENT_SCHEMA)
    ingest.store_batch(paths, ingest.accepted_rows(again), 1)
    assert sorted(r.user_id for r in spark.read.parquet(paths.events).collect()) == [0, 1, 2]


def test_merged_steps_give_the_stages_of_all_rows(spark):
    """Made-up events of few users in many small batches, views late and early; every third batch is tried twice."""
    rng = np.random.default_rng(8)
    names = ["view_product", "add_to_cart", "checkout", "purchase", "search"]
    start, seen = dt.datetime(2025, 1, 1), []
    table = StepTable(spark, tempfile.mkdtemp(prefix="steps-"), merged=2)
    for k in range(7):
        times = [start + dt.timedelta(hours=int(h)) for h in rng.integers(0, 120, 12)]
        rows = [(int(rng.integers(1, 5)), names[rng.integers(0, 5)], t, 1, 0, t, None) for t in times]
        batch = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
        for _ in range(2 if k % 3 == 0 else 1):
            table.add(funnel_steps(batch), k)
        seen += rows
        expected = funnel.funnel_user_stages(apply_load_rules(spark.createDataFrame(seen, RAW_EVENT_SCHEMA)))
        assert sorted(map(str, read_funnel_stages(spark, table.root).collect())) == sorted(map(str, expected.collect()))
    stored = {(r.user_id, r.event_name, r.event_time) for r in table.steps().collect()}
    assert len(stored) < len({row[:3] for row in seen if row[1] != "search"})
