"""License notices against a brute-force containment of every window."""

import random

import pytest

from shoplytics.llm.licenses import NOTICES, known_licenses, scan_licenses


def found(spark, rows, **options):
    df = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, license string")
    return sorted(((r.doc_id, r.license, round(r.containment, 6)) for r in scan_licenses(df, **options).collect()), key=str)


def shingles(text):
    words = text.lower().split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_whole_and_damaged_notices(spark):
    """Made-up texts with notices in which up to one word is changed."""
    rng = random.Random(8)
    rows, expected = [(900, None), (901, ""), (902, "MIT License.")], []
    for doc_id in range(150):
        name = rng.choice(list(NOTICES))
        notice = NOTICES[name].split()
        if doc_id % 3 == 0:
            notice[rng.randrange(len(notice))] = "changed"
        share = len(set(shingles(" ".join(notice))) & set(shingles(NOTICES[name]))) / len(set(shingles(NOTICES[name])))
        before, after = (" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(40))) for _ in range(2))
        rows.append((doc_id, f"{before}\n{'  '.join(notice).upper()}\n{after}"))
        if share >= 0.75:
            expected.append((doc_id, name, round(share, 6)))
    rows += [(None, NOTICES["MIT"]), (7, NOTICES["MIT"] + " word" * 300_000)]
    expected += [(None, "MIT", 1.0), (7, "MIT", 1.0)]
    assert found(spark, rows) == sorted(expected, key=str)


def test_empty_table_and_short_notice(spark):
    assert found(spark, []) == []
    with pytest.raises(ValueError):
        found(spark, [], notices={"short": "only three words"})


def test_license_texts_and_headers(spark):
    """Every known text is found under its own name alone, also as a comment with other quotation marks."""
    texts = [(name, text) for name, own in known_licenses().items() for text in own]
    rows = [(k, "// " + text.replace(' "', " \u201c").replace("\n", "\n// ")) for k, (_, text) in enumerate(texts)]
    assert found(spark, rows) == sorted(((k, name, 1.0) for k, (name, _) in enumerate(texts)), key=str)


def test_usual_wordings(spark):
    both = "\n\n".join(known_licenses()[name][-1] for name in ("BSD-3-Clause", "MIT"))
    rows = [
        (1, 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'),
        (2, "(Released under the MIT License)"),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
         "documentation files (the 'Software'), to deal in the Software without restriction, including"),
        (4, both),
    ]
    names = [(doc_id, name) for doc_id, name, _ in found(spark, rows)]
    assert names == [(1, "Apache-2.0"), (2, "MIT"), (3, "MIT"), (4, "BSD-3-Clause"), (4, "MIT")]
