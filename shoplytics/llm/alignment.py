"""How the tokens of two tokenizers line up in every document, and which pairs of tokens usually go together.

Two tokens are linked where their bytes overlap. Neither tokenizer has tokens that continue over a space after a word, so both
end there and a text is aligned word by word, each distinct word once. The work runs on Arrow tables, one part of the
documents at a time:

1. Texts become lists of words; flattened, with the index of each word's document, and encoded by a dictionary.
2. Both tokenizers encode the dictionary. Running sums of the tokens' bytes, restarted at every word, say where they end.
3. A full join of the two tables on (word, end) gives the ends that both share, and sorted by end the links between them.
4. Links are counted per document, and per part in how many documents each pair of tokens is linked.

Spark adds up the counts of all parts and hands every part the totals of its own pairs, so a pair that every document
holds costs a row per part, not a row per document.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import stored
from shoplytics.llm.token_counts import SPLIT

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters of text that one part holds; a longer text is a part of its own.
PART_CHARACTERS = 6_000_000

# A space ends a word only if no white space is before it, as a run of white space is split as a whole.
_RUN = re.compile(r"\s ")
_WORD = re.compile(r" (\s*(?:\S+(?:[^\S ]\s*)?)*)")
_PART = "part long, pairs array<long>, held_by array<long>"
_DIGEST = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B) with the bytes of their tokens.

    ``byte_path`` is a JSON vocabulary whose ids follow the order of its merges; ``piece_path`` is a SentencePiece model that
    puts a space before every text.
    """

    def __init__(self, byte_path: str, piece_path: str) -> None:
        with open(byte_path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(map(letters.get, t)): i for t, i in content["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the pieces of the model continue over spaces")
        self.space = self.model.piece_to_id("▁")
        pieces = [
            bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        by_id = {i: token for token, i in ranks.items()}
        self.bytes_a = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.bytes_b = pa.array(pieces, pa.large_binary())
        number = max(len(self.bytes_a), len(self.bytes_b))
        self.written = pa.array([f"{i}{mark}" for i in range(number) for mark in ",|;"], pa.large_string())

    def encode(self, words: Sequence[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The tokens of both for every word, with the space before it."""
        a = [self.encoding.encode_ordinary(f" {word}") for word in words]
        b = [ids or [self.space] for ids in self.model.encode(list(words), num_threads=1)]
        return pa.array(a, pa.list_(pa.int64())), pa.array(b, pa.list_(pa.int64()))


@functools.lru_cache(maxsize=2)
def tokenizers(folder: str | None) -> Tokenizers:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Tokenizers(os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))


def align_tokenizers(docs: DataFrame, folder: str | None = None, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), with how its tokens by A and B line up.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the shortest runs of tokens after which both end, and ``n_links`` the
    pairs of tokens that share bytes. A pair of ids counts in how many rows it is linked: ``count_sum`` adds this up over
    the links, ``n_best`` counts the links to the most usual partner (or partners) of their A token. ``groups_sha256`` is the hash of
    the groups, written as ``a1,a2|b1;a3|b2``.

    A null or empty text has no tokens, zeros and an empty hash, and so has a text that a tokenizer does not keep byte by
    byte, such as one with the character U+2581. Repeated rows count as often as they occur; other columns are ignored.
    ``folder`` holds both vocabularies on every executor, by default TOKENIZER_DIR.
    """
    schema = f"{_PART}, {_DIGEST}, groups_sha256 string, links array<int>, times array<int>"
    aligned = stored(docs.select("doc_id", "text").mapInArrow(_align_parts(folder, part_characters), schema))
    pairs = aligned.filter("pairs is not null").select("part", F.posexplode(F.arrays_zip("pairs", "held_by")).alias("at", "p"))
    pairs = pairs.select("part", "at", F.col("p.pairs").alias("pair"), F.col("p.held_by").alias("held_by"))
    totals = pairs.groupBy("pair").agg(F.sum("held_by").alias("count"))
    totals = totals.withColumn("a", F.shiftright("pair", 32))
    best = totals.groupBy("a").agg(F.max("count").alias("highest"))
    totals = totals.join(best, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    known = pairs.join(totals, "pair").select(F.col("part").alias("for_part"), "at", "count", "is_best")
    rows = aligned.filter("pairs is null").drop("pairs", "held_by")
    return (
        rows.groupBy("part")
        .cogroup(known.groupBy("for_part"))
        .applyInArrow(_score_part, f"{_DIGEST}, n_best long, count_sum long, groups_sha256 string")
    )


def _align_parts(folder: str | None, part_characters: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(folder)
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy()
            begin = 0
            while begin < len(sizes):
                held = np.cumsum(sizes[begin:])
                end = begin + max(1, int(np.searchsorted(held, part_characters, "right")))
                rows = batch.slice(begin, end - begin)
                yield from _align_part(part, rows.column("doc_id"), rows.column("text").to_pylist(), both)
                part, begin = part + 1, end

    return align


def split_words(text: str | None) -> list[str]:
    """The words of a text: what lies between single spaces, where runs of white space belong to the word after them."""
    if not text:
        return []
    return _WORD.findall(f" {text}") if text[0] == " " or _RUN.search(text) else text.split(" ")


def _align_part(part: int, doc_ids: pa.Array, texts: list[str | None], both: Tokenizers) -> Iterator[pa.RecordBatch]:
    lists = pa.array(map(split_words, texts), pa.list_(pa.string()))
    parents = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists).dictionary_encode()
    codes = words.indices.to_numpy()
    links, groups, counts, whole = _align_words(words.dictionary, both)
    broken = np.unique(parents[~whole[codes]])
    kept = ~np.isin(parents, broken)
    parents, codes = parents[kept], codes[kept]
    bounds = np.searchsorted(parents, np.arange(len(texts) + 1))
    sums = np.zeros((len(codes) + 1, counts.shape[1]), np.int64)
    np.cumsum(counts[codes], axis=0, out=sums[1:])
    numbers = sums[bounds[1:]] - sums[bounds[:-1]]
    pairs, held_by, linked = _count_links(parents, codes, *links)
    linked_bounds = np.searchsorted(linked["doc"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    yield pa.RecordBatch.from_pydict(
        {"part": [part], "pairs": pa.array([pairs], pa.list_(pa.int64())), "held_by": pa.array([held_by], pa.list_(pa.int64()))}
        | {name: pa.nulls(1, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        | {"groups_sha256": pa.nulls(1, pa.string())}
        | {name: pa.nulls(1, pa.list_(pa.int32())) for name in ("links", "times")}
    )
    size = len(texts)
    columns = {"part": pa.array(np.full(size, part))}
    columns |= {name: pa.nulls(size, pa.list_(pa.int64())) for name in ("pairs", "held_by")}
    columns |= {"doc_id": doc_ids.cast(pa.int64())}
    columns |= {name: pa.array(numbers[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
    columns["groups_sha256"] = pa.array(_hash_groups(groups, codes, bounds), pa.string())
    for name in ("links", "times"):
        columns[name] = pa.ListArray.from_arrays(linked_bounds, linked[name].cast(pa.int32()).combine_chunks())
    yield pa.RecordBatch.from_pydict(columns)


def _token_ends(tokens: pa.ListArray, token_bytes: pa.Array, name: str) -> tuple[pa.Table, pa.Array]:
    """``word``, ``end`` and id of each token, and the joined bytes of each word."""
    ids, word = pc.list_flatten(tokens), pc.list_parent_indices(tokens).to_numpy()
    pieces = token_bytes.take(ids)
    ends = np.cumsum(pc.binary_length(pieces).to_numpy())
    firsts = tokens.offsets.to_numpy()[:-1]
    before = np.concatenate(([0], ends))[firsts]
    joined = pc.binary_join(pa.LargeListArray.from_arrays(tokens.offsets.cast(pa.int64()), pieces), pa.scalar(b"", pa.large_binary()))
    return pa.table({"word": word, "end": ends - before[word], name: ids}), joined


def _align_words(words: pa.Array, both: Tokenizers) -> tuple[tuple, pa.Array, np.ndarray, np.ndarray]:
    """The links of every word, its groups as text, its numbers of A tokens, B tokens, groups and links, and if it is whole."""
    size = len(words)
    tokens_a, tokens_b = both.encode(words.to_pylist())
    (a, joined_a), (b, joined_b) = _token_ends(tokens_a, both.bytes_a, "a"), _token_ends(tokens_b, both.bytes_b, "b")
    text = _with_space(words)
    whole = pc.and_(pc.equal(joined_a, text), pc.equal(joined_b, text)).to_numpy(zero_copy_only=False)
    a, b = (t.filter(pa.array(whole[t["word"].to_numpy()])) for t in (a, b))
    ends = a.join(b, ["word", "end"], join_type="full outer", use_threads=False).sort_by([("word", "ascending"), ("end", "ascending")])
    word = ends["word"].to_numpy()
    from_a, from_b = (pc.is_valid(ends[name]).to_numpy(zero_copy_only=False) for name in "ab")
    shared = from_a & from_b
    group = np.cumsum(shared) - shared
    linked_a, linked_b = (pc.fill_null_backward(ends[name]).to_numpy() for name in "ab")
    counts = np.stack([np.bincount(word[chosen], minlength=size) for chosen in (from_a, from_b, shared, from_a | from_b)], axis=1)
    # The tokens of a group are written in order, those of A before those of B.
    ids = np.concatenate((linked_a[from_a], linked_b[from_b]))
    place = np.concatenate((2 * group[from_a], 2 * group[from_b] + 1))
    order = np.argsort(place, kind="stable")
    ids, place = ids[order], place[order]
    last = np.append(place[1:] != place[:-1], True)[: len(place)]
    written = both.written.take(pa.array(3 * ids + last * (1 + place % 2)))
    offsets = np.concatenate(([0], np.cumsum(counts[:, 0] + counts[:, 1])))
    groups = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), written), pa.scalar("", pa.large_string()))
    bounds = np.concatenate(([0], np.cumsum(counts[:, 3])))
    return ((linked_a << 32) | linked_b, bounds), groups, counts, whole


def _with_space(words: pa.Array) -> pa.Array:
    space = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(space, words.cast(pa.large_string()), pa.scalar("", pa.large_string())).cast(pa.large_binary())


def _count_links(parents: np.ndarray, codes: np.ndarray, links: np.ndarray, bounds: np.ndarray) -> tuple:
    """The distinct pairs of the part, how many documents hold each, and per document its pairs and their links."""
    used = pa.table({"doc": parents, "word": codes}).group_by(["doc", "word"], use_threads=False).aggregate([([], "count_all")])
    doc, word, uses = (used[name].to_numpy() for name in ("doc", "word", "count_all"))
    distinct = pa.array(links).dictionary_encode()
    numbers = bounds[word + 1] - bounds[word]
    steps = np.arange(numbers.sum()) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    table = pa.table(
        {
            "doc": np.repeat(doc, numbers),
            "links": distinct.indices.to_numpy()[np.repeat(bounds[word], numbers) + steps],
            "uses": np.repeat(uses, numbers),
        }
    )
    linked = table.group_by(["doc", "links"], use_threads=False).aggregate([("uses", "sum")]).rename_columns(["doc", "links", "times"])
    linked = linked.sort_by([("doc", "ascending"), ("links", "ascending")])
    held_by = np.bincount(linked["links"].to_numpy(), minlength=len(distinct.dictionary))
    return distinct.dictionary.to_numpy(), held_by, linked


def _hash_groups(groups: pa.Array, codes: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The hash of each document's groups, which are those of its words one after another."""
    written = groups.take(pa.array(codes))
    _, offsets, content = written.buffers()
    ends = np.frombuffer(offsets, np.int64, len(codes) + 1)[bounds] if len(codes) else np.zeros(len(bounds), np.int64)
    content = memoryview(content or b"")
    spans = zip(ends[:-1], ends[1:], strict=True)
    return [hashlib.sha256(content[begin : end - 1]).hexdigest() if end > begin else "" for begin, end in spans]


def _score_part(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Look up the corpus-wide counts of the links of one part's documents and add them up."""
    known = known.sort_by("at")
    links, times = docs["links"].combine_chunks(), pc.list_flatten(docs["times"]).to_numpy()
    doc, link = pc.list_parent_indices(links).to_numpy(), pc.list_flatten(links).to_numpy()
    bounds = np.searchsorted(doc, np.arange(len(docs) + 1))
    docs = docs.drop_columns(["part", "links", "times"])
    for name, worth in (("n_best", known["is_best"].cast(pa.int64())), ("count_sum", known["count"])):
        sums = np.concatenate(([0], np.cumsum(times * worth.to_numpy()[link], dtype=np.int64)))
        docs = docs.append_column(name, pa.array(sums[bounds[1:]] - sums[bounds[:-1]], pa.int64()))
    return docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"))
