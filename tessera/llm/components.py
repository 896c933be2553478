"""Connected components of an edge list, as rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` with ``low``: the smallest of u and its neighbours."""
    lows = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(lows, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_minimum(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    found = _with_minimum(down)
    moved = found.select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(found.select("u", F.col("low").alias("v"))).filter("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node that has an edge.

    ``edges`` has the columns ``u`` and ``v``; direction, repeats and loops do
    not matter. Alternates the large-star and small-star steps of Kiveris et
    al. (2014), which hook every node to the smallest one in sight, until
    nothing changes. Each round is checkpointed to the shared folder, so a lost
    executor repeats one round at most.
    """
    shared_dir(edges.sparkSession)
    edges = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
