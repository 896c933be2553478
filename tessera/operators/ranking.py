"""Importance of the nodes of a weighted graph (PageRank, Brin and Page, 1998)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir

#: Rounds between checkpoints.
ROUNDS = 6


def importance(edges: DataFrame, follow: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``node`` and ``importance`` of every node of ``edges`` (``src``, ``dst``, ``weight``); the values add up to 1.

    The weights of the edges that leave a node add up to 1. A walker follows
    them with the chance ``follow`` and else starts anew at any node, as always
    where no edge leads on. Values are exact up to the share ``error`` of each.

    Values are solved up to a common factor first: y = 1 + ``follow`` * (what
    leads to the node), which needs no account of nodes without a way on. Every
    round shrinks the summed error by ``follow``, and no y is below 1, so the last change bounds what
    is left for each node. Most of that error soon shrinks evenly, so each group
    of rounds ends with a step along the last change, of the length that brings the values
    closest (Anderson, 1965), if it does. Groups are checkpointed to the shared
    folder, so a lost executor repeats one group at most.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("src", "dst", "weight")
    nodes = edges.select("src").union(edges.select("dst")).distinct()
    # An edge without weight from each node to itself keeps those that nothing leads to.
    edges = edges.union(nodes.select("src", "src", F.lit(0.0))).checkpoint()
    ranks = edges.select("src").distinct().withColumns({c: F.lit(1 / (1 - follow)) for c in ("value", "last")})
    change = math.inf
    while change * follow / (1 - follow) > error:
        for _ in range(ROUNDS):
            ranks = ranks.join(edges, "src").groupBy(F.col("dst").alias("src")).agg(
                (1 + follow * F.sum(F.col("value") * F.col("weight"))).alias("value"),
                *[F.max(F.when(F.col("src") == F.col("dst"), F.col(c))).alias(before) for c, before in (("value", "last"), ("last", "older"))])
        ranks = ranks.checkpoint()
        latest, former = F.col("value") - F.col("last"), F.col("last") - F.col("older")
        change, along, square = ranks.agg(F.sum(F.abs(latest)), F.sum(latest * (former - latest)), F.sum((former - latest) ** 2)).first()
        if not change or not square:
            break
        # One more round from the moved former values leads to the moved values.
        length = along / square
        moved = ranks.select("src", (F.col("value") + length * latest).alias("value"), (F.col("last") + length * former).alias("last"))
        closer = moved.agg(F.sum(F.abs(latest))).first()[0]
        if closer < change:
            ranks, change = moved, closer
    total = ranks.agg(F.sum("value")).first()[0]
    return ranks.select(F.col("src").alias("node"), (F.col("value") / F.lit(total)).alias("importance"))
