"""Token alignment against whole texts encoded by the libraries themselves and compared token by token."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplytics.llm.alignment import align_tokenizers

SCHEMA = "doc_id long, text string, part long, links string"
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(parts):
    end, out = 0, []
    for token, content in parts:
        out.append((token, end, end + len(content)))
        end += len(content)
    return out


def tokens(text, encoders):
    first, second = encoders
    hidden = [b for b in range(256) if b not in SHOWN]
    letters = {chr(b): b for b in SHOWN} | {chr(256 + k): b for k, b in enumerate(hidden)}
    encoded = first.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
    b = []
    for i in second.encode(text):
        name = second.id_to_piece(i)
        b.append((i, bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()))
    whole = f" {text}".encode()
    return (spans(a), spans(b)) if b"".join(c for _, c in a) == whole == b"".join(c for _, c in b) else ([], [])


def expected(rows, encoders):
    linked, out, count = [], [], Counter()
    for _, text in rows:
        a, b = tokens(text, encoders) if text else ([], [])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        count.update(set(links))
        linked.append((a, b, links))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for (doc_id, _), (a, b, links) in zip(rows, linked, strict=True):
        ends, groups, before = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, _, e in side if before < e <= end) for side in (a, b)))
            before = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        usual = sum(count[p] == best[p[0]] for p in links)
        out.append((doc_id, len(a), len(b), len(ends), len(links), usual, sum(count[p] for p in links), digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_characters", [300, 1_000_000])
def test_equals_plain_alignment(spark, encoders, part_characters):
    """Made-up texts of odd pieces, among them special tokens, runs of white space and characters that B changes."""
    rng = random.Random(3)
    odd = ["a", "tokenization", "b's", " ", "  ", "\n", "\t", "é", "漢字", "<s>", "<0x0A>", "<|endoftext|>", "\x00", "　", "\x85",
           "\x1c", ",", "12", "😀", "\r", " the", " and"]
    rows = [(k, "".join(rng.choices(odd, k=rng.randrange(25)))) for k in range(300)]
    rows += [(1, " the same"), (1, " the same"), (None, "no id"), (400, None), (401, "a▁b c"), (402, " "), (403, "x" * 500), (404, "▁")]
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    out = align_tokenizers(docs, part_characters=part_characters).collect()
    assert sorted(map(tuple, out), key=str) == expected(rows, encoders)


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "several long words " * 50_000, 0, "")], SCHEMA)
    row = align_tokenizers(docs, part_characters=1000).first()
    assert row.n_groups and row.n_best == row.n_links == row.count_sum


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).collect() == []
