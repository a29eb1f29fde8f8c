"""Exact equal-size buckets (SQL ``NTILE``) without sorting the rows.

A bucket starts at a known rank, so all that is needed are the rows at these few ranks. They are found digit by digit:
count the rows by their leading bits, keep the group that holds the rank, and count its rows by the next bits. Every
count is added up within the tasks first and only counts reach the driver, at most ``2**DIGIT_BITS`` per bucket. The bucket
of a row then follows from comparing it with the rows where the buckets start.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGIT_BITS = 13


def rows_at(df: DataFrame, group: Column, number: Column, wanted: dict[int, list[int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """The ``number`` at each of the 1-based ranks ``wanted`` within each ``group``, and how many rows are below it.

    Both columns hold whole numbers; nulls are ignored. Returns (number, rows below) by (group, rank); ranks beyond the
    group's rows are missing.
    """
    rows = df.select(group.cast("long").alias("g"), number.cast("long").alias("v")).filter(F.col("g").isin(list(wanted)))
    low, high = rows.agg(F.min("v"), F.max("v")).first()
    if low is None:
        return {}
    shift = 0
    while (high >> shift) - (low >> shift) >= 1 << DIGIT_BITS:
        shift += 1
    found = {(g, rank): (None, 0) for g, ranks in wanted.items() for rank in ranks}
    chosen, step = rows, None
    while True:
        counts = defaultdict(list)
        for g, digit, n in chosen.groupBy("g", F.shiftright("v", shift).alias("d")).count().collect():
            counts[g, None if step is None else digit >> step].append((digit, n))
        for (g, rank), (lead, below) in list(found.items()):
            del found[g, rank]
            for digit, n in sorted(counts[g, lead]):
                if below + n >= rank:
                    found[g, rank] = (digit, below)
                    break
                below += n
        if shift == 0 or not found:
            return found
        leads = defaultdict(set)
        for (g, _), (lead, _) in found.items():
            leads[g].add(lead)
        chosen = rows.filter(
            reduce(Column.__or__, [(F.col("g") == g) & F.shiftright("v", shift).isin(sorted(kept)) for g, kept in leads.items()])
        )
        step = min(shift, DIGIT_BITS)
        shift -= step


def exact_ntile(df: DataFrame, value: Column, tie: Column, buckets: int) -> Column:
    """NTILE(``buckets``) over ``value``, then ``tie``, as a column for ``df``.

    Both are whole numbers that are never null, and ``tie`` is unique. ``df`` is read several times, so it should be stored.
    """
    n = df.count()
    sizes = [n // buckets + (k < n % buckets) for k in range(buckets)]
    starts = [sum(sizes[:k]) + 1 for k in range(1, buckets) if sizes[k]]
    values = rows_at(df, F.lit(0), value, {0: starts}) if starts else {}
    inside = defaultdict(list)
    for (_, rank), (first, below) in values.items():
        if rank > below + 1:
            inside[first].append(rank - below)
    ties = rows_at(df, value, tie, inside) if inside else {}
    bucket = F.lit(1)
    for (_, rank), (first, below) in values.items():
        reached = value >= first
        if rank > below + 1:
            reached = (value > first) | ((value == first) & (tie >= ties[first, rank - below][0]))
        bucket = bucket + reached.cast("int")
    return bucket
