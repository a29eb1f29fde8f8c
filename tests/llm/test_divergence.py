"""Source divergence against a plain computation over all sources and terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplytics.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string, term string"


def expected(rows, least, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def rates(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        p, whole = rates(own), rates(sum((c for (k, _), c in counts.items() if k == lang), Counter()))
        pairs = []
        for (other_lang, other), c in counts.items():
            if other_lang == lang and other != source:
                q = rates(c)
                pairs.append((-sum(far(p[t], q[t]) for t in kept), other.encode(), other))
        marks = [(-far(p[t], whole[t]), t.encode(), t) for t in kept if own[t] and p[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
            out |= {(lang, source, part, item, -v, k) for k, (v, _, item) in enumerate(found, 1)}
    return out


def made_up(count):
    rng = random.Random(5)
    words = ["The", "the", "é", "École", "x1y", "ab-cd", "漢字", "\x85", "z" * 500, *(f"w{'abcdefgh'[k % 8]}{k}" for k in range(60))]
    rows = []
    for k in range(count):
        text = rng.choice(["", None, *[" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(8)]])
        rows.append((k, text, rng.choice(["en", "en", "fr", None]), rng.choice([None, "", *(f"s{j}" for j in range(7))])))
    return [*rows, *rows[:20], (1, "lonely words", "de", "a"), (2, None, "de", "b"), (3, "many words " * 120_000, "en", "s1")]


@pytest.mark.parametrize("blocks", [{}, {"sources_per_block": 2, "terms_per_block": 7}])
def test_equals_plain_computation(spark, blocks):
    rows = made_up(200)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    out = source_divergence(docs, least_documents=3, top_terms=4, **blocks).collect()
    assert len(out) == len(set(out))
    assert set(map(tuple, out)) == expected(rows, 3, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
