"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours to the smallest node
    it knows, then its smaller ones. Each step groups by node and keeps only a minimum, so a node with very many
    links never has them gathered in one place, and the number of steps grows with the logarithm of the graph.
    Links with a null end or between a node and itself are ignored. No links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = materialize(edges.filter("u != v").distinct())
    before, now = (0,), _fingerprint(edges)
    while now[0] and now != before:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        edges = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = edges.distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        moved = edges.join(lowest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(moved.union(lowest).distinct())
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed % 1_000_003)).first())
