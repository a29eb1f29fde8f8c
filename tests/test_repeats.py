"""Repeated rows are found exactly, and only rows that may have copies are compared in full."""

import datetime as dt
from collections import Counter

import pytest

from shoplytics.functions import repeats
from shoplytics.functions.repeats import split_repeats
from shoplytics.operators import quality, visits
from shoplytics.sources.schemas import RAW_EVENT_SCHEMA


def test_copies_are_counted_exactly(spark, tmp_path, monkeypatch):
    """Made-up rows with nulls, names that differ in case only and a row that comes 3000 times; then with so few bits that most are shared."""
    rows = [(k, "a" if k % 2 else "A", None) for k in range(2000)] * 2 + [(None, None, "x")] * 3000 + [(None, "x", None), (-1, "", ""), (-1, "", None)]
    rows += [(k, "alone", "y") for k in range(5000)]
    spark.createDataFrame(rows, "k long, name string, text string").repartition(5).write.parquet(f"{tmp_path}/rows")
    table = spark.read.parquet(f"{tmp_path}/rows")
    for bits in (repeats._BITS, 1 << 12):
        monkeypatch.setattr(repeats, "_BITS", bits)
        counted = repeats.count_copies(table).collect()
        assert Counter({tuple(r)[:3]: r.copies for r in counted}) == Counter(rows) and len(counted) == len(set(rows))
        assert Counter(map(tuple, repeats.drop_copies(table).collect())) == Counter(set(rows))
        single, others = (part.count() for part in repeats.split_repeats(table))
        assert single + others == len(rows) and others >= 7000
        assert bits == 1 << 12 or others < 7050


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Made-up raw events of which 20 were delivered twice and one 40 times."""
    start = dt.datetime(2025, 1, 1)
    times = [start + dt.timedelta(minutes=7 * k) for k in range(600)]
    rows = [(k % 9, "search" if k % 3 else "purchase", t, k, None, t, f"app {k}") for k, t in enumerate(times)]
    path = f"{tmp_path_factory.mktemp('deliveries')}/events"
    spark.createDataFrame(rows + rows[:20] + rows[30:31] * 39, RAW_EVENT_SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "report,distinct_rows",
    [
        (visits.visit_transitions, lambda found: sum(r.transitions for r in found if r.to_event)),
        (quality.dedupe_events, lambda found: len(found) if sum(r.copies for r in found) == 659 else None),
        (quality.event_quality_summary, lambda found: found[0].total_rows - found[0].repeated_rows),
    ],
)
def test_reports_compare_only_rows_that_may_have_copies(deliveries, monkeypatch, report, distinct_rows):
    compared = []

    def split(rows):
        single, others = split_repeats(rows)
        compared.append(others.count())
        return single, others

    for module in (repeats, quality):
        monkeypatch.setattr(module, "split_repeats", split)
    assert distinct_rows(report(deliveries).collect()) == 600
    assert len(compared) == 1 and 80 <= compared[0] <= 82
