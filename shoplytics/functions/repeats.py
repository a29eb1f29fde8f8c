"""Repeated rows of a wide table, found without moving the whole table.

Rows that are equal in every column have equal hashes. Only the hashes are counted over the whole table; a row whose hash comes
once has no copy and stays where it is. The other rows are then compared in full, so the result is exact. The hashes that
repeat reach every task as a bitmap of 32 MB at most; where two hashes share a bit, a few more rows are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 28
# Spark builds bitmaps of 4096 bytes. A row that is looked up reads the whole of one, so they are cut into smaller parts.
_BITMAP_BYTES, _PART_BYTES = 4096, 128


def split_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without a copy, rows that may have copies); together they are ``rows``, and copies are never apart.

    Null equals null. ``rows`` is read three times, so it must come from stored data.
    """
    bit = F.pmod(F.xxhash64(*rows.columns), F.lit(_BITS)).alias("_bit")
    hashes = rows.groupBy(F.xxhash64(*rows.columns).alias("hash")).agg(F.count("*").alias("n")).filter("n > 1")
    bits = hashes.select(F.pmod("hash", F.lit(_BITS)).alias("bit"))
    marked = rows.select("*", bit).join(F.broadcast(_bitmap_parts(bits)), _place("_bit", _PART_BYTES) == F.col("_place"), "left")
    byte = F.substring("_part", (F.col("_bit") % (8 * _PART_BYTES) / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    repeats = F.coalesce(is_set, F.lit(False))
    return marked.filter(~repeats).select(*rows.columns), marked.filter(repeats).select(*rows.columns)


def _place(bit: str, size: int) -> Column:
    """The number of the bitmap of ``size`` bytes that holds a bit."""
    return F.floor(F.col(bit) / (8 * size))


def _bitmap_parts(bits: DataFrame) -> DataFrame:
    """The parts with a bit of ``bits``: ``_place`` and ``_part``."""
    # Each bitmap is built in one place from its few bits, not merged from one of every task.
    dealt = bits.select(_place("bit", _BITMAP_BYTES).alias("place"), (F.col("bit") % (8 * _BITMAP_BYTES)).alias("at")).repartition("place")
    bitmaps = dealt.groupBy("place").agg(F.bitmap_construct_agg("at").alias("bitmap"))
    count = _BITMAP_BYTES // _PART_BYTES
    parts = bitmaps.select("place", "bitmap", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("k"))
    part = F.substring("bitmap", F.col("k") * _PART_BYTES + 1, F.lit(_PART_BYTES))
    return parts.select((F.col("place") * count + F.col("k")).alias("_place"), part.alias("_part")).filter(F.bitmap_count("_part") > 0)


def count_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct row of ``rows``, with the number of its ``copies``."""
    single, others = split_repeats(rows)
    counted = others.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    return single.withColumn("copies", F.lit(1).cast("long")).union(counted)


def drop_copies(rows: DataFrame) -> DataFrame:
    """The distinct rows of ``rows``."""
    single, others = split_repeats(rows)
    return single.union(others.distinct())
