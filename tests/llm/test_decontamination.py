"""Leaked benchmark items against a brute-force comparison of every window with every item."""

import random
from collections import Counter

from shoplytics.llm.decontamination import RADIUS, _weighted_similarity, _within_radius, find_leaks


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def brute_force(docs, items):
    leaks = {}
    for doc_id, text in docs:
        words = shingles((text or "").lower().split())
        for item_id, item in items:
            own = Counter(shingles((item or "").lower().split()))
            size = sum(own.values())
            for start in range(len(words)) if own else ():
                window = Counter(words[start : start + size])
                similarity = (own & window).total() / (own | window).total()
                if similarity >= 0.75:
                    leaks[doc_id, item_id] = max(similarity, leaks.get((doc_id, item_id), 0))
    return {key: round(value, 6) for key, value in leaks.items()}


def leaks(spark, docs, items):
    docs = spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string")
    out = find_leaks(docs, items)
    assert out.columns == ["doc_id", "item_id", "similarity", "first_word", "text_md5"]
    rows = [(r.doc_id, r.item_id, round(r.similarity, 6)) for r in out.collect()]
    assert len(rows) == len(set(rows))
    return {(d, i): s for d, i, s in rows}


def test_edited_passages_match_brute_force(spark):
    """Made-up items planted in made-up texts, with none to several of their words changed."""
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(8, 60)))) for k in range(25)]
    items += [(90, "only four words here"), (91, None), (92, ""), (93, "la " * 12)]
    docs = [(500, None), (501, ""), (502, "la " * 30), (503, "Only four  words here"), (504, "here are only four words here")]
    for doc_id in range(60):
        words = rng.choices(vocabulary, k=rng.randrange(0, 120))
        passage = rng.choice(items[:25])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 9])):
            passage[rng.randrange(len(passage))] = rng.choice(vocabulary)
        at = rng.randrange(len(words) + 1)
        docs.append((doc_id, " \n" + "  ".join(words[:at] + passage + words[at:]).upper()))
    docs.append(docs[10])
    expected = brute_force(docs, items)
    assert len(expected) > 30 and (503, 90) in expected
    assert leaks(spark, docs, items) == expected


def test_no_fingerprint_within_the_radius_is_missed(spark):
    rng = random.Random(2)
    items = [(k, rng.getrandbits(63) - (1 << 62)) for k in range(20)]
    windows = []
    for k in range(300):
        value = items[k % 20][1] & (2**64 - 1)
        for bit in rng.sample(range(64), rng.randrange(0, 26)):
            value ^= 1 << bit
        windows.append((k, value - 2**64 if value >= 2**63 else value, k // 20 % 3))
    items = [(k, fingerprint, k % 3) for k, fingerprint in items]
    found = _within_radius(
        spark.createDataFrame(windows, "window long, fingerprint long, length int"),
        spark.createDataFrame(items, "item long, fingerprint long, length int"),
    )
    near = {(w, i) for w, a, m in windows for i, b, n in items if m == n and ((a ^ b) & (2**64 - 1)).bit_count() <= RADIUS}
    assert near and set(map(tuple, found.collect())) == near


def test_empty_tables(spark):
    assert leaks(spark, [], [(1, "a b c d e f")]) == {}
    assert leaks(spark, [(1, "a b c d e f")], []) == {}


def test_repeated_shingles_count_as_often_as_they_occur(spark):
    rng = random.Random(4)
    pairs = [[[rng.randrange(6) for _ in range(rng.randrange(1, 15))] for _ in "ab"] for _ in range(50)]
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    for row in df.select("a", "b", _weighted_similarity("a", "b").alias("similarity")).collect():
        a, b = Counter(row.a), Counter(row.b)
        assert abs(row.similarity - (a & b).total() / (a | b).total()) < 1e-12
