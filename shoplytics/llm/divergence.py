"""How the word use of each source differs from the other sources of its language, and which words set it apart.

Comparing all sources of a language over all of its terms is a cube of (source, source, term). It is cut into cells of a
block of sources, another block of sources and a block of terms, each one task:

1. Terms are counted once per source; terms that few documents hold are dropped.
2. Every slice of counts (source block, term block) is copied to the cells that need it.
3. A cell adds up, over its terms, how far each two of its sources differ. A cell on the diagonal also picks the terms
   that are more frequent in a source than in its language.
4. What the cells found is added up, or ranked, along the terms.

A cell is as large as its blocks, however many sources, terms or documents there are. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 32, 8192
# Terms that a counting task holds before it passes its counts on, and bytes of a text that it splits at once.
HELD_TERMS, PIECE_BYTES = 400_000, 1 << 20
# Rates are parts per this number.
UNIT_STEPS, UNIT_STEP = 3, 1000

_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def source_divergence(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    sources_per_block: int = SOURCES_PER_BLOCK,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` for all sources of ``docs`` (``text``, ``lang``, ``source``).

    A term is a run of letters A to Z and characters beyond ASCII; A to Z are lower-cased. Terms in fewer than
    ``least_documents`` documents of a language are ignored. A term's rate is its smoothed share of all counts,
    ``p = 1 + floor(10**9 * (count + 2) / (total + 2 * terms))``; two rates differ by ``floor((p - q)**2 / (p + q))``.

    Rows of part ``pair`` give the sum of these differences to every other source (``item``) of the language. Rows of
    part ``term`` give the ``top_terms`` terms (``item``) that are more frequent in the source than in its language. Ranks
    start from 1 at the highest value; ties go by ``item``. Null texts, languages and sources count as empty strings.
    A source without terms is compared like any other; a language without terms has pairs of value 0. An empty table
    gives no rows. Repeated rows count as often as they occur; other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(_frequent_terms(docs, least_documents))
    cells = _cells(counts, docs.select("lang", "source").distinct(), sources_per_block, terms_per_block)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return _compare_cell(cell, top_terms)

    found = cells.groupBy("lang", "row", "col", "term_block").applyInPandas(
        compare, "lang string, source string, part string, item string, value long"
    )
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def _frequent_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Counts ``n`` per ``lang``, ``source`` and ``term``, with ``lang_n``, that of the language; ``leads`` is 1 once per term.

    All rows of a term are dealt to one task, which needs no further shuffle to add up its sources and its language.
    """
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    by_source = (
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    term = Window.partitionBy("lang", "term")
    return (
        by_source.withColumns(
            {
                "lang_n": F.sum("n").over(term),
                "held_by": F.sum("documents").over(term),
                "leads": (F.col("source") == F.min("source").over(term)).cast("long"),
            }
        )
        .filter(F.col("held_by") >= least_documents)
        .drop("documents", "held_by")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, added up within the task as far as memory allows."""
    counts: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            occurrences, documents = counts[lang, source]
            before, own = len(documents), set()
            for words in _words(text.as_py().translate(_LETTERS)):
                occurrences.update(words)
                own.update(words)
            documents.update(own)
            held += len(documents) - before
            if held > HELD_TERMS:
                yield from _as_batches(counts)
                counts.clear()
                occurrences, held = None, 0
    yield from _as_batches(counts)


def _words(text: bytes) -> Iterator[list[bytes]]:
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def _as_batches(counts: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (occurrences, documents) in counts.items():
        size = len(occurrences)
        terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
        columns = {
            "lang": pa.array([lang] * size, pa.string()),
            "source": pa.array([source] * size, pa.string()),
            "term": terms,
            "n": pa.array(occurrences.values(), pa.int64()),
            "documents": pa.array(map(documents.__getitem__, occurrences), pa.int64()),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _cells(counts: DataFrame, sources: DataFrame, sources_per_block: int, terms_per_block: int) -> DataFrame:
    """The counts of every cell, and one row without a term for each of its sources, which holds the totals."""
    totals = counts.groupBy("lang").agg(F.sum("leads").alias("lang_terms"), F.sum("n").alias("lang_total"))
    shape = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(totals, "lang", "left")
    shape = shape.fillna(0).select(
        "lang",
        "lang_terms",
        "lang_total",
        F.ceil(F.col("sources") / sources_per_block).alias("source_blocks"),
        F.greatest(F.ceil(F.col("lang_terms") / terms_per_block), F.lit(1)).alias("term_blocks"),
    )
    own_block = F.pmod(F.xxhash64("source"), "source_blocks").alias("own_block")
    term_block = F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")
    slices = counts.join(shape, "lang").select(
        "lang", "source", "term", "n", "lang_n", "leads", own_block, term_block, "source_blocks"
    )
    block_terms = slices.groupBy("lang", "term_block").agg(F.sum("leads").alias("block_terms"))
    source_totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    heads = (
        sources.join(shape, "lang")
        .join(source_totals, ["lang", "source"], "left")
        .withColumn("own_block", own_block)
        .withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
        .join(block_terms, ["lang", "term_block"], "left")
        .fillna(0, ["source_total", "block_terms"])
        .drop("term_blocks")
    )
    rows = slices.drop("leads").unionByName(heads, allowMissingColumns=True)
    return rows.withColumn("other", F.explode(_numbers("source_blocks"))).select(
        "*", F.least("own_block", "other").alias("row"), F.greatest("own_block", "other").alias("col")
    )


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _rates(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 2) / (total + 2 * terms))`` by long division, so that no product overflows."""
    rest, whole = np.asarray(counts, np.int64) + 2, np.asarray(total + 2 * terms, np.int64)
    rate, rest = np.divmod(rest, whole)
    for _ in range(UNIT_STEPS):
        digits, rest = np.divmod(rest * UNIT_STEP, whole)
        rate = rate * UNIT_STEP + digits
    return rate + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_cell(cell: pd.DataFrame, top_terms: int) -> pd.DataFrame:
    heads, counts = cell[cell["term"].isna()], cell[cell["term"].notna()]
    lang, row, col = (heads[name].iloc[0] for name in ("lang", "row", "col"))
    lang_terms, lang_total, block_terms = (int(heads[name].iloc[0]) for name in ("lang_terms", "lang_total", "block_terms"))
    names = pd.Index(heads["source"])
    terms, firsts = np.unique(counts["term"].to_numpy(object), return_index=True)
    table = np.zeros((len(names), len(terms)), np.int64)
    table[names.get_indexer(counts["source"]), np.searchsorted(terms, counts["term"].to_numpy(object))] = counts["n"]
    totals = heads["source_total"].to_numpy(np.int64)[:, None]
    # Terms of the block that none of these sources holds all have the same rate in a source: one more column for them.
    rates = _rates(np.hstack([table, np.zeros_like(totals)]), totals, lang_terms) if lang_terms else np.ones((len(names), 1), int)
    weights = np.append(np.ones(len(terms), np.int64), block_terms - len(terms))
    found = []
    upper = heads["own_block"].to_numpy() == row
    lower = heads["own_block"].to_numpy() == col
    for a in np.flatnonzero(upper):
        others = np.flatnonzero(lower & (np.arange(len(names)) != a))
        values = _difference(rates[a], rates[others]) @ weights
        found += [(names[a], "pair", names[b], v) for b, v in zip(others, values, strict=True)]
        if row != col:
            found += [(names[b], "pair", names[a], v) for b, v in zip(others, values, strict=True)]
    if row == col and len(terms):
        usual = _rates(counts["lang_n"].to_numpy(np.int64)[firsts], lang_total, lang_terms)
        for a, name in enumerate(names):
            marks = np.flatnonzero((table[a] > 0) & (rates[a, :-1] > usual))
            values = _difference(rates[a, marks], usual[marks])
            best = np.lexsort((marks, -values))[:top_terms]
            found += [(name, "term", terms[marks[k]], values[k]) for k in best]
    out = pd.DataFrame(found, columns=["source", "part", "item", "value"])
    out.insert(0, "lang", lang)
    return out


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source against the other sources of its language, and the terms that mark it."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
