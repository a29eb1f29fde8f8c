"""Benchmark items that leaked into documents, found with SimHash fingerprints of item-sized windows.

Everything here is DataFrame functions. A text is its lower-case words between white space; windows and items are
compared by their five-word shingles, each weighted by how often it occurs. A text of fewer words is one shingle as a whole,
so a short item is found where it is the whole text of a document, not where its words occur by chance.

1. A window starts at every shingle that also lies in the first part of an item, and is as long as that item. Any
   passage that is similar enough to an item has such a shingle, because it can lack only a small part of the item.
2. Windows and items get 64-bit SimHash fingerprints. A fingerprint is cut into four blocks of 16 bits. If two
   fingerprints differ in at most ``RADIUS`` bits, one of the blocks differs in at most a quarter of them; the index
   holds every item under all block values that close, so no pair within the radius is missed. Windows only meet items
   of their own length.
3. Pairs within the radius are verified by their exact weighted similarity.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 4
# Two passages at the least similarity differ in 11 bits on average; under 1% of them differ in more than this.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
# Tables of up to this many numbers (some 10 MB) are broadcast; larger ones are joined by a shuffle.
BROADCAST_NUMBERS = 500_000


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Which of ``items`` (``item_id``, ``text``) occur in which of ``docs`` (``doc_id``, ``text``).

    One row per document text and item at ``similarity`` or more: ``doc_id``, ``item_id``, ``similarity`` (of the
    best window), ``first_word`` (where that starts, from 0) and ``text_md5``. Null and empty texts match nothing;
    items of under five words match texts of the same words only. Repeated rows give one result; other columns are ignored.
    """
    items = materialize(
        items.select("item_id", _shingles("text").alias("shingles"))
        .filter("size(shingles) > 0")
        .select("item_id", "shingles", F.size("shingles").alias("length"), F.monotonically_increasing_id().alias("item"))
    )
    docs = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_md5"), "text").filter("text is not null")
    starts = _window_starts(docs, items, similarity)
    windows = docs.join(_broadcast_if_small(starts, 2 + 2 * F.size("starts")), "text_md5").select(
        "doc_id", "text_md5", "starts", _shingles("text").alias("shingles")
    )
    cut = F.transform("starts", lambda s: s.withField("shingles", F.slice("shingles", s["first_word"] + 1, s["length"])))
    windows = windows.select("doc_id", "text_md5", F.explode(cut).alias("w")).select("doc_id", "text_md5", "w.*")
    windows = materialize(windows.distinct().withColumn("window", F.monotonically_increasing_id()))
    pairs = _within_radius(_fingerprints(windows, "window"), _fingerprints(items, "item"))
    verified = (
        pairs.join(windows.drop("length"), "window")
        .join(items.select("item", "item_id", F.col("shingles").alias("item_shingles")), "item")
        .withColumn("similarity", _weighted_similarity("shingles", "item_shingles"))
        .filter(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("similarity", "first_word"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return (
        verified.groupBy("doc_id", "item_id", "text_md5")
        .agg(best)
        .select("doc_id", "item_id", "best.similarity", "best.first_word", "text_md5")
    )


def _shingles(text: str) -> Column:
    """Hashes of the five-word shingles of a text, in order and with repeats; a shorter text is one shingle, an empty one none."""
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")

    def of_words(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        hashes = F.transform(places, lambda at: F.xxhash64(*[F.get(w, at + k) for k in range(SHINGLE_WORDS)]))
        return F.when(F.get(w, F.lit(0)) != "", hashes).otherwise(F.array().cast("array<bigint>"))

    # The array around the words binds them once; as a plain column they would be split again for every shingle.
    return F.get(F.transform(F.array(words), of_words), F.lit(0))


def _broadcast_if_small(df: DataFrame, numbers: Column) -> DataFrame:
    """``df``, to be broadcast if its rows, of ``numbers`` numbers each, are few."""
    df = materialize(df)
    return F.broadcast(df) if (df.agg(F.sum(numbers)).first()[0] or 0) <= BROADCAST_NUMBERS else df


def _window_starts(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """``text_md5`` and its ``starts``: where windows begin and how many shingles they are long."""
    early = F.slice("shingles", 1, F.floor((1 - similarity) * F.size("shingles")).cast("int") + 1)
    early = items.select(F.explode(early).alias("shingle"), "length").distinct()
    found = docs.select("text_md5", F.posexplode(_shingles("text")).alias("first_word", "shingle"))
    found = found.join(_broadcast_if_small(early, F.lit(2)), "shingle")
    return found.groupBy("text_md5").agg(F.collect_set(F.struct("first_word", "length")).alias("starts"))


def _fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``length`` and the SimHash of its ``shingles``: each bit is the majority of that bit over all shingles."""
    bits = range(BLOCKS * BLOCK_BITS)
    ones = [F.sum(F.getbit("shingle", F.lit(b)).cast("int")).alias(f"b{b}") for b in bits]
    shingles = texts.select(key, "length", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy(key, "length").agg(F.count("*").alias("n"), *ones)
    set_bits = [F.when(2 * F.col(f"b{b}") > F.col("n"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(0) for b in bits]
    return materialize(counts.select(key, "length", reduce(Column.bitwiseOR, set_bits).alias("fingerprint")))


def _within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs ``window``, ``item`` of equal ``length`` whose fingerprints differ in at most ``RADIUS`` bits."""
    flips = [sum(1 << b for b in c) for n in range(BLOCK_RADIUS + 1) for c in combinations(range(BLOCK_BITS), n)]
    flips = F.split(F.lit(",".join(map(str, flips))), ",").cast("array<int>")
    low = F.lit((1 << BLOCK_BITS) - 1).cast("long")

    def blocks(fingerprint: str) -> Column:
        cut = [F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(low) for k in range(BLOCKS)]
        return F.posexplode(F.array(*cut)).alias("block", "value")

    index = items.select("item", "length", F.col("fingerprint").alias("item_fingerprint"), blocks("fingerprint"))
    index = index.withColumn("flip", F.explode(flips)).withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    return (
        windows.select("window", "length", "fingerprint", blocks("fingerprint"))
        .join(index.drop("flip").hint("merge"), ["block", "value", "length"])
        .filter(distance <= RADIUS)
        .select("window", "item")
        .distinct()
    )


def _weighted_similarity(a: str, b: str) -> Column:
    """Shared over all shingles of two lists, where a shingle counts as often as it occurs."""

    def numbered(shingles: str) -> Column:
        """Every shingle hashed with the number of its copy: sorted, a shingle's copies are one run."""

        def of_runs(s: Column, begins: Column) -> Column:
            def copies(begin: Column, run: Column) -> Column:
                last = F.coalesce(F.get(begins, run + 1), F.size(s)) - 1
                return F.transform(F.sequence(begin, last), lambda at: F.xxhash64(F.get(s, begin), at - begin))

            return F.flatten(F.transform(begins, copies))

        def of_sorted(s: Column) -> Column:
            begins = F.filter(
                F.sequence(F.lit(0), F.size(s) - 1), lambda at: (at == 0) | (F.get(s, at) != F.get(s, at - 1))
            )
            return F.get(F.transform(F.array(begins), lambda b: of_runs(s, b)), F.lit(0))

        # The arrays around the sorted shingles and the beginnings of runs bind them once.
        return F.get(F.transform(F.array(F.sort_array(shingles)), of_sorted), F.lit(0))

    shared = F.size(F.array_intersect(numbered(a), numbered(b)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how similar the passage is."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
