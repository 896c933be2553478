"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import row_key, word_count
from tessera.session import shared_dir
from tessera.sources.files import load_table

WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
GROUP_ROWS = 4096

_TINY = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``source_rows`` and ``target`` of every source in ``sizes``.

    Sources take the weights in turn, in code point order with null last. They
    share the total size by weight; a target never exceeds ``max_copies`` times
    its source's size, and what lies above is shared again among the others.
    """
    shared_dir(sizes.sparkSession)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1)).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    most = max_copies * F.col("source_size")
    share, full = 0.0, -1
    while True:
        capped = most <= F.lit(share) * F.col("weight")
        now, taken, weight = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, most).otherwise(0)), F.sum(F.when(~capped, F.col("weight")))).first()
        if now == full or not weight:
            break
        share, full = (total - taken) / weight, now
    target = F.least(most.cast("double"), F.lit(share) * F.col("weight"))
    return sources.select("source", "source_size", "source_rows", target.alias("target"))


def _settle(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round all chances but one to 0 or 1, so that the sum of size times chance stays as it is.

    Takes the entries in turn and moves mass between the open one and the next,
    either way at random with odds that keep each expectation, until one of the
    two is 0 or 1 (Deville and Tillé's pivotal method, weighted by size). With
    the largest first, the one left open at the end is mostly a small one.
    """
    done = chances.copy()
    odds = random.random(len(done))
    k, p = 0, done[0]
    for n in range(1, len(done)):
        ratio, q = sizes[n] / sizes[k], done[n]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        move = up if odds[n] * (up + down) < down else -down
        p, q = p + move, q - move / ratio
        if _TINY < p < 1 - _TINY:
            done[n] = round(q)
        else:
            done[k], k, p = round(p), n, q
    done[k] = min(max(p, 0.0), 1.0)
    return done


def _settle_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "lot"], ascending=[False, True], ignore_index=True)
    random = np.random.default_rng(int(rows["lot"].iloc[0]) & (2**63 - 1))
    rows["chance"] = _settle(rows["size"].to_numpy(float), rows["chance"].to_numpy(float), random)
    return rows


def round_copies(rows: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``rows`` with ``chance`` rounded to 0 or 1 for every row.

    Needs ``source``, ``source_rows``, ``size`` (above 0), ``lot`` (a random
    long that is the same in every run) and ``chance``. The rows of a source
    are dealt into groups of about ``group_rows``. Each group leaves at most one
    row open; the open rows of all groups are grouped again, until one is left
    for each source, which is rounded to the nearer side. So a source's sum
    misses its target by half a document at most, and no group grows with a
    source.
    """
    groups = F.ceil(F.col("source_rows") / group_rows)
    most = rows.agg(F.max(groups)).first()[0]
    settled = []
    while most:
        dealt = rows.withColumn("group", F.pmod(F.xxhash64("lot", F.lit(len(settled))), groups))
        rows = dealt.groupBy("source", "group").applyInPandas(_settle_group, dealt.schema).drop("group").checkpoint()
        is_open = (F.col("chance") > _TINY) & (F.col("chance") < 1 - _TINY)
        if most == 1:
            settled.append(rows)
            break
        settled.append(rows.filter(~is_open))
        rows = rows.filter(is_open).withColumn("source_rows", groups)
        most = -(-most // group_rows)
    return reduce(DataFrame.union, settled or [rows]).withColumn("chance", F.round("chance"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 42) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size). A source needs
    target / source_size copies of each document: all get the whole part, and
    the fraction is a chance that dependent rounding turns into one more copy
    or none. Texts without words are never taken.

    The outcome depends on the rows and ``seed`` only, so reruns agree. Repeated
    rows are rounded one by one. Null is a source of its own. Other columns are
    ignored; an empty table gives no rows.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    shared_dir(docs.sparkSession)
    sizes = sizes.checkpoint()
    targets = source_targets(sizes, weights, max_copies)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(wanted + _TINY)
    rows = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumns({
        "lot": F.xxhash64("doc_id", "size", F.lit(seed)), "whole": whole, "chance": F.greatest(wanted - whole, F.lit(0.0))})
    is_open = (F.col("chance") > _TINY) & (F.col("size") > 0)
    rounded = round_copies(rows.filter(is_open)).union(rows.filter(~is_open).withColumn("chance", F.lit(0.0)))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("chance")).otherwise(0).cast("long")
    return rounded.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                          (copies * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with all its columns.

    Rows without an id and rows that share one are mixed like any other. Rows
    that are equal in all columns are taken as often as the mix takes them together.
    """
    copies = mix_sources(docs.select(row_key(docs).alias("doc_id"), "text", "source"), weights, max_copies)
    copies = copies.groupBy(F.col("doc_id").alias("key")).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    rows = docs.select(row_key(docs).alias("key"), F.struct(*docs.columns).alias("row")).dropDuplicates(["key"])
    return rows.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(load_table(spark, data_dir, "documents"))
