"""Repeated passages against a plain comparison of all windows; suffix arrays against sorted suffixes."""

import random

import numpy as np
import pytest

from shoplytics.llm.repeated_passages import cut_repeats
from shoplytics.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, version string, spans int"


def expected(rows, length):
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    lowest = {}
    for i, text in texts:
        for k in range(len(text) - length + 1):
            window = text[k : k + length]
            lowest[window] = min(i, lowest.get(window, i))
    out = []
    for (doc_id, _), (i, text) in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if lowest[text[k : k + length]] < i:
                gone[k : k + length] = b"\x01" * length
        edges = np.flatnonzero(np.diff([0, *gone, 0])).tolist()
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((doc_id, len(text), list(zip(edges[::2], edges[1::2], strict=True)), kept))
    return sorted(out, key=str)


def cut(spark, rows, **options):
    out = cut_repeats(spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA), **options).collect()
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in out), key=str)


def made_up(count):
    """Documents that share passages of a few made-up lines, near and whole copies, long runs and odd characters."""
    rng = random.Random(8)
    letters = "ab cdé漢\x00\n"
    lines = ["".join(rng.choices(letters, k=rng.randrange(20, 160))) for _ in range(12)] + ["a" * 400, "ab" * 90]
    rows = []
    for k in rng.sample(range(1000), count):
        parts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(4)]
        for _ in range(rng.randrange(4)):
            line = rng.choice(lines)
            begin = rng.randrange(len(line))
            parts.insert(rng.randrange(5), line[begin : begin + rng.randrange(10, 400)])
        rows.append((k, "".join(parts)))
    rows += [(2000 + k, text) for k, (_, text) in enumerate(rows[:10])] + rows[:2] + [(rows[3][0], rows[4][1])]
    return [*rows, (None, rows[5][1]), (None, rows[6][1] * 2), (3000, None), (3001, ""), (3002, "x" * 49), (3003, "x" * 50)]


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 20_000, "shard_bytes": 1500}])
def test_equals_plain_comparison(spark, options):
    rows = made_up(150)
    assert cut(spark, rows, **options) == expected(rows, 50)


def test_unique_ids_and_long_text(spark):
    text = " ".join(map(str, range(900_000)))
    rows = cut(spark, [(1, text), (2, "new" + text), (3, text[3_145_000:3_145_800])])
    assert [r[1] - len(r[3]) for r in rows] == [0, len(text), 800]


def test_empty_table(spark):
    assert cut(spark, []) == []


@pytest.mark.parametrize("text", [b"banana", b"\x00\x00\x00", b"ab" * 40, bytes(range(256)) * 2, b"z"])
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data).tolist()
    assert order == sorted(range(len(text)), key=lambda k: text[k:])
    shared = common_prefixes(data, np.array(order), np.array([0, len(text) // 2] if len(text) > 1 else [0]), 20)
    for a, b in zip(order, order[1:], strict=False):
        same = next((k for k in range(20) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or b + k >= len(text) or a + k >= len(text)), 20)
        assert shared[b] == same
