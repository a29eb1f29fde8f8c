"""Exact copies against a plain grouping by content."""

import hashlib
import re

from pyspark.sql import functions as F

from shoplytics.llm.exact_dedup import mark_duplicates

ROWS = [
    (5, "a b c"), (2, "abc"), (9, "a  b\tc"), (7, "a b\nc "), (4, "abd"), (3, None), (1, ""), (8, " \r\n"),
    (None, "unnamed"), (11, "unnamed"), (None, "alone"), (12, "same"), (12, "same"), (13, "é"), (14, "é"),
    (15, "a bc"), (16, "long " * 50_000), (17, "long" * 50_000), (18, "ABC"),
]


def expected(rows):
    groups = {}
    for i, (doc_id, text) in enumerate(rows):
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(content, []).append((-len(text or ""), doc_id is None, doc_id or 0, i))
    out = []
    for content, members in groups.items():
        keep = rows[min(members)[3]][0]
        digest = hashlib.sha256(content.encode()).hexdigest()
        out += [(rows[m[3]][0], keep, len(members), m == min(members), digest) for m in members]
    return sorted(out, key=str)


def marked(spark, rows, **options):
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, kept int")
    out = mark_duplicates(df, **options)
    assert out.columns == ["doc_id", "text", "keep_id", "group_size", "kept", "text_sha256"]
    return sorted(map(tuple, out.drop("text").collect()), key=str)


def test_groups_and_survivors(spark):
    assert marked(spark, ROWS) == expected(ROWS)


def test_colliding_hashes_are_told_apart_by_their_bytes(spark):
    assert marked(spark, ROWS, hashed=lambda c: F.length(c) % 2) == expected(ROWS)


def test_empty_table(spark):
    assert marked(spark, []) == []
