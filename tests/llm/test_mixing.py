"""Targets against repeated resharing, and the sample against the rules of the mix."""

import random
from collections import defaultdict

import pytest

from shoplytics.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, target int"


def mixed(spark, rows, **options):
    df = spark.createDataFrame([(d, t, s, "clash", 1) for d, t, s in rows], SCHEMA)
    return mix_sources(df, **options).collect()


def reshared_targets(sizes, weights=(5, 2, 1)):
    """Share the budget by weight; cut what exceeds two epochs and share the excess again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), 1.5 * sum(sizes.values())
    while left > 1e-9 and len(full) < len(names):
        total = sum(weight[s] for s in names if s not in full)
        for s in names:
            if s not in full:
                target[s] += left * weight[s] / total
        left = 0.0
        for s in names:
            if s not in full and target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                full.add(s)
    return target


def test_targets_and_taken_words(spark):
    """Made-up sources of very different sizes, one of them null and one with a third of all rows."""
    rng = random.Random(3)
    names = [None, "a", "B", "é", "z", "", "hot", "hot", "hot", "hot"]
    rows = [(k, "w " * rng.randrange(1, 90), rng.choice(names)) for k in range(2000)]
    rows += [(5000, None, "a"), (5001, "", "only blank"), (5002, " \n", "only blank"), (None, "x y", "a"), (7, "x", "a")]
    out = mixed(spark, rows)
    assert sorted(map(str, out)) == sorted(map(str, mixed(spark, rows[::-1])))
    assert len(out) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.taken >= r.epochs * r.size
    expected = reshared_targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)


def test_better_documents_are_taken_more_often(spark):
    rows = [(k, "plain words only", "a") for k in range(3000)] + [(k + 3000, "| ** ##", "a") for k in range(3000)]
    out = mixed(spark, rows, budget_percent=30)
    plain = sum(r.taken for r in out if r.doc_id < 3000)
    assert plain > 3 * sum(r.taken for r in out if r.doc_id >= 3000)


def test_empty_table(spark):
    assert mixed(spark, []) == []
