"""Counts after edits against encoding the whole edited text."""

import random

from shoplytics.llm.token_counts import TokenTree, default_vocabulary, edit_counts, piece_counter, token_tree

PARTS = ["it's", " we're", "  ", "\n\n", " 12", "3", "é", " Wörter", "!!", "'", "ll", " \t", "a", " the", "漢字", "🙂", "'v", "e"]


def test_random_edits_match_full_encoding():
    counter, rng = piece_counter(default_vocabulary()), random.Random(6)
    for round_ in range(150):
        text = "".join(rng.choices(PARTS, k=rng.choice([0, 1, 5, 400])))
        tree = TokenTree.of_text(text, counter)
        for _ in range(12):
            start = rng.randrange(len(text) + 1)
            end = min(len(text), start + rng.choice([0, 1, 3, 200 * (round_ % 5 == 0)]))
            text, encoded = tree.replace(text, start, end, "".join(rng.choices(PARTS, k=rng.randrange(4))), counter)
            assert tree.tokens == len(counter.encoding.encode_ordinary(text))
            assert tree.sums[1, 0] == len(text)
        assert TokenTree.from_bytes(tree.to_bytes()).tokens == tree.tokens


def test_an_edit_encodes_only_its_surroundings():
    counter = piece_counter(default_vocabulary())
    text = "some words " * 50_000
    tree = TokenTree.of_text(text, counter)
    text, encoded = tree.replace(text, 300_000, 300_004, "changed", counter)
    assert encoded < 10 and tree.tokens == len(counter.encoding.encode_ordinary(text))


def test_rows(spark):
    edit = (0, 3, "One")
    rows = [(1, "one two", [edit, (99, 120, " end")]), (2, None, [edit]), (3, "", None), (None, "one", [None]), (1, "x", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start int, end int, new string>>")
    out = edit_counts(docs).collect()
    assert [r.text for r in out] == ["One two end", "One", "", "one", "x"]
    encode = piece_counter(default_vocabulary()).encoding.encode_ordinary
    assert [r.tokens_after for r in out] == [len(encode(r.text)) for r in out]
    assert [r.tokens_before for r in out] == [len(encode(text or "")) for _, text, _ in rows]
    stored = docs.filter("text is not null").withColumn("tree", token_tree("text"))
    assert edit_counts(stored, stored["tree"]).count() == 4
    assert edit_counts(docs.limit(0)).count() == 0
