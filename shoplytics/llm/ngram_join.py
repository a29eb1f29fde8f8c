"""Similarity join of documents on their word n-grams: groups of texts whose Jaccard similarity reaches a bound.

1. Every text becomes its set of distinct five-word shingles. Equal sets are one node from here on.
2. The number of sets that hold each shingle is counted exactly. Shingles of one set only can match nothing, so
   only their number is kept; the others are ordered from rare to frequent.
3. Prefix filter: two similar sets share a shingle among the first few of each in that order. Sets join on those,
   and length, positional and suffix filters drop pairs that cannot reach the bound.
4. Each remaining pair is verified once, exactly.

A group of m near copies has m * m / 2 pairs. To find its component without them, the sets of one shingle are first
compared with a few of their number. Only sets in different components are then compared with each other; a pair
within one component cannot change it. So no link between components is lost, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shoplytics.functions.workspace import materialize
from shoplytics.llm.components import connected_components
from shoplytics.llm.shingles import shingle_hashes, words_by_text

SIMILARITY_PERCENT = 75
# Shingles that one counting task holds in memory.
SLICE_SHINGLES = 3_000_000
# Parts of these that it counts one after the other.
COUNTED_PARTS = 16
# Members of a shingle's list that the others are compared with after the first one.
EXTRA_PIVOTS = 6
SUFFIX_PARTS = 16
_HASH_BITS = 55


def ngram_components(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all their shingles; ``component_id`` is the
    smallest ``doc_id`` reachable by links. A null, empty or blank text has no shingles and no links. A null
    ``doc_id`` is never a ``component_id`` unless all of its component are null. Repeated rows stay repeated. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = materialize(docs.mapInPandas(_describe_sets, "doc_id long, n_shingles long, set_id long"))
    filled = sets.filter("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    links = similar_sets(docs, filled.agg(F.sum("n_shingles")).first()[0] or 0, percent)
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    lowest = groups.join(classes, "set_id").groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = groups.join(lowest, "component").select("set_id", "component_id")
    named = classes.join(grouped, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "first_id").alias("component_id")
    )
    linked = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    return (
        sets.withColumn("set_id", linked)
        .join(named, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def similar_sets(docs: DataFrame, total_shingles: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between sets of shingles that give the same components as all similar pairs."""
    slices = max(1, -(-total_shingles // SLICE_SHINGLES))
    packed = docs.select("text").mapInPandas(
        _pack_slices(slices), "slice int, ids binary, sizes binary, counts binary, shingles binary"
    )
    shared = packed.groupBy("slice").applyInPandas(_shared_shingles, "node long, n int, gram long")
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    sets = (
        shared.groupBy("node", "n")
        .agg(F.collect_list("gram").alias("grams"))
        .withColumn("least", least)
        .filter(F.size("grams") >= F.col("least"))
        .select("node", "n", "least", F.array_sort("grams").alias("grams"))
    )
    sets = materialize(sets.withColumn("parts", _part_counts("grams")))
    prefix = F.slice("grams", 1, F.size("grams") - F.col("least") + 1)
    postings = materialize(
        sets.select("node", "n", F.size("grams").alias("matchable"), "parts", F.posexplode(prefix).alias("at", "gram"))
    )
    return _connecting_pairs(sets.select("node", "n", "grams"), postings, percent)


def _connecting_pairs(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Verified links that connect every component, with each pair of sets verified at most once."""
    leading = [F.struct(1 - F.col("matchable") / F.col("n"), "node")]
    drawn = [F.xxhash64("node", F.lit(k)) for k in range(EXTRA_PIVOTS)]
    links = checked = sets.sparkSession.createDataFrame([], "a long, b long")
    for find in (lambda x: _pairs_with_pivots(x, leading), lambda x: _pairs_with_pivots(x, drawn), _pairs_across):
        pairs = find(_open_lists(postings, links)).filter(_may_reach(percent))
        pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        verified = materialize(_verify(pairs.distinct().join(checked, ["a", "b"], "left_anti"), sets, percent))
        checked = checked.union(verified.select("a", "b"))
        links = links.union(verified.filter("similar").select("a", "b"))
    return links


def _open_lists(postings: DataFrame, links: DataFrame) -> DataFrame:
    """The members of each shingle's list with their component so far, without lists that lie in one component."""
    known = connected_components(links)
    members = postings.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = members.groupBy("gram").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.min_by("component", F.xxhash64("node")).alias("main"),
    )
    return materialize(members.join(several.filter("low < high").select("gram", "main"), "gram"))


def _pairs_with_pivots(lists: DataFrame, orders: list[Column]) -> DataFrame:
    """Pairs of a member and its list's first member by each of ``orders``, where their components differ."""
    member = F.struct(*[c for c in lists.columns if c not in ("gram", "main")])
    firsts = lists.groupBy("gram").agg(*[F.min_by(member, order).alias(f"p{k}") for k, order in enumerate(orders)])
    pivots = firsts.select("gram", F.explode(F.array_distinct(F.array(*firsts.columns[1:]))).alias("p"))
    pivots = pivots.select("gram", "p.*")
    same_list = F.col("x.gram") == F.col("y.gram")
    return lists.alias("x").join(pivots.alias("y"), same_list & (F.col("x.component") != F.col("y.component")))


def _pairs_across(lists: DataFrame) -> DataFrame:
    """All pairs of members of a list in different components; each has a member outside the list's main one."""
    outside = lists.filter("component != main")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    differ = F.col("x.component") != F.col("y.component")
    return outside.alias("x").join(lists.alias("y"), (F.col("x.gram") == F.col("y.gram")) & differ & once)


def _may_reach(percent: int) -> Column:
    """Length, positional and suffix filters: each bounds the shared shingles of ``x`` and ``y`` from above."""
    needed = F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent))
    length = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    position = F.least(F.col("x.matchable") - F.col("x.at"), F.col("y.matchable") - F.col("y.at")) >= needed
    fewer = F.zip_with("x.parts", "y.parts", lambda a, b: F.least(a, b))
    return length & position & (F.aggregate(fewer, F.lit(0), lambda a, b: a + b) >= needed)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a``, ``b`` and whether they are ``similar``."""
    first = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    second = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    similar = 100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)
    return pairs.join(first, "a").join(second, "b").select("a", "b", similar.alias("similar"))


def _describe_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [np.unique(shingle_hashes(words)) for words in words_by_text(batch["text"].tolist())]
        yield pd.DataFrame(
            {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_id": [_set_id(s) for s in sets]}
        )


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a sorted set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def _pack_slices(slices: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Deal the shingles of all sets into ``slices`` by value, many sets to a row."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: dict[int, np.ndarray] = {}
            count = 0
            for words in words_by_text(batch["text"].tolist()):
                shingles = np.unique(shingle_hashes(words))
                if len(shingles):
                    held.setdefault(_set_id(shingles), shingles)
                    count += len(shingles)
                if count > SLICE_SHINGLES // 8:
                    yield _packed(held, slices)
                    held, count = {}, 0
            if held:
                yield _packed(held, slices)

    return pack


def _packed(sets: dict[int, np.ndarray], slices: int) -> pd.DataFrame:
    ids = np.fromiter(sets, np.int64, len(sets))
    sizes = np.fromiter(map(len, sets.values()), np.int32, len(sets))
    shingles = np.concatenate(list(sets.values()))
    owner = np.repeat(np.arange(len(ids)), sizes)
    part = ((shingles >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    # Only slices that get shingles have a row, so rows grow with the texts and not with the number of slices.
    filled, begins = np.unique(part[order], return_index=True)
    rows = []
    for k, chosen in zip(filled, np.split(order, begins[1:]), strict=True):
        some, counts = np.unique(owner[chosen], return_counts=True)
        arrays = (ids[some], sizes[some], counts.astype(np.int32), shingles[chosen])
        rows.append((int(k), *(a.tobytes() for a in arrays)))
    return pd.DataFrame(rows, columns=["slice", "ids", "sizes", "counts", "shingles"])


def _shared_shingles(part: pd.DataFrame) -> pd.DataFrame:
    """Of one slice, every shingle that several sets hold, as a number that sorts from rare to frequent.

    The shingles are counted in ``COUNTED_PARTS`` parts by value, one after the other, so little is held besides the slice.
    """
    ids, sizes = (np.frombuffer(b"".join(part[name]), kind) for name, kind in (("ids", np.int64), ("sizes", np.int32)))
    _, firsts = np.unique(ids, return_index=True)
    first = np.zeros(len(ids), bool)
    first[firsts] = True
    found = [_shared_of_part(*_part_of_slice(part, first, k)) for k in range(COUNTED_PARTS)]
    owner, grams = (np.concatenate(arrays) for arrays in zip(*found, strict=True))
    return pd.DataFrame({"node": ids[owner], "n": sizes[owner], "gram": grams})


def _part_of_slice(part: pd.DataFrame, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of part ``k`` of a slice and the places of their sets, of equal sets only those of the ``first``."""
    owners, chosen, begin = [], [], 0
    for counts, shingles in zip(part["counts"], part["shingles"], strict=True):
        counts, shingles = np.frombuffer(counts, np.int32), np.frombuffer(shingles, np.uint64)
        owner = np.repeat(np.arange(begin, begin + len(counts), dtype=np.int32), counts)
        here = first[owner] & (shingles % np.uint64(COUNTED_PARTS) == k)
        owners.append(owner[here])
        chosen.append(shingles[here])
        begin += len(counts)
    return np.concatenate(owners), np.concatenate(chosen)


def _shared_of_part(owner: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, place, holders = np.unique(shingles, return_inverse=True, return_counts=True)
    holders = holders[place]
    several = holders > 1
    rarity = np.minimum(8 * np.log2(holders[several]), 255).astype(np.uint64)
    ordered = (rarity << np.uint64(_HASH_BITS)) | (shingles[several] & np.uint64((1 << _HASH_BITS) - 1))
    return owner[several], ordered.astype(np.int64)


@F.pandas_udf(ArrayType(IntegerType()))
def _part_counts(grams: pd.Series) -> pd.Series:
    """How many shingles of a set fall into each of ``SUFFIX_PARTS`` parts by hash."""
    return grams.map(lambda g: np.bincount(np.asarray(g, np.int64) % SUFFIX_PARTS, minlength=SUFFIX_PARTS))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id`` for every document."""
    return ngram_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
