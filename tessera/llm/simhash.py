"""Near-duplicate detection on 64-bit SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.text import row_key
from tessera.session import shared_dir
from tessera.sources.files import load_table

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6

#: Larger groups of fingerprints with the same key are split.
GROUP_ROWS = 1 << 14

#: Reference fingerprints of the distance tables.
PIVOTS = np.array([xxh64_intdigest(f"pivot {i}") for i in range(16)], np.uint64)

_HASHES_AT_ONCE = 1 << 18
_SHORT_RUN = 16
_TILE = 1024


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, unsigned; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle has one shingle, the whole sequence. A
    bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))))
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    total, ones = 0, np.zeros(64, np.int64)
    while len(some := np.fromiter(islice(hashes, _HASHES_AT_ONCE), ">u8")):
        ones += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter((text_fingerprint(t, shingle_words, seed) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(compute, f"doc_id {kind}, bits bigint")


def agreeing_masks(mask: int, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> list[int]:
    """Parts of ``mask``, as signed longs: numbers that differ in ``max_bits`` of its bits or fewer agree in one part at least.

    The bits are cut into ``blocks`` blocks. So few differing bits touch at
    most ``max_bits`` of them, so some choice of the other blocks agrees fully.
    """
    bits = [1 << i for i in range(64) if mask >> i & 1]
    edges = [len(bits) * i // blocks for i in range(blocks + 1)]
    cut = [sum(bits[a:b]) for a, b in pairwise(edges)]
    return [sum(chosen) - (sum(chosen) >> 63 << 64) for chosen in combinations(cut, blocks - max_bits)]


def _near(bits: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (i, j) differ in ``max_bits`` bits or fewer.

    By the triangle inequality no distance to a pivot can differ by more than
    the distance of the pair, so most pairs go after a look at the table.
    """
    alive = np.arange(len(i))
    for column in table.T:
        alive = alive[np.abs(column[i[alive]] - column[j[alive]]) <= max_bits]
    return alive[np.bitwise_count(bits[i[alive]] ^ bits[j[alive]]) <= max_bits]


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked members the smallest label among them, in place."""
    while len(i):
        low = np.minimum(labels[i], labels[j])
        np.minimum.at(labels, labels[i], low)
        np.minimum.at(labels, labels[j], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        differ = labels[i] != labels[j]
        i, j = i[differ], j[differ]


def _group_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within one large group: fewer edges than members.

    Members are sorted by their distance to the first pivot, so each tile only
    meets those at most ``max_bits`` further on; pairs already connected are
    not looked at again.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    bits, table = bits[order], table[order]
    labels = np.arange(len(bits))
    for a in range(0, len(bits), _TILE):
        rows = np.arange(a, min(a + _TILE, len(bits)))
        end = np.searchsorted(table[:, 0], table[rows[-1], 0] + max_bits, side="right")
        for b in range(a, end, _TILE):
            columns = np.arange(b, min(b + _TILE, end))
            i, j = np.nonzero((labels[rows][:, None] != labels[columns]) & (rows[:, None] < columns))
            i, j = rows[i], columns[j]
            near = _near(bits, table, i, j, max_bits)
            _merge(labels, i[near], j[near])
    linked = np.flatnonzero(labels != np.arange(len(bits)))
    return order[linked], order[labels[linked]]


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links among rows that are sorted by key and hold every key's rows whole."""
    key, bits, node = rows["key"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy()
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    size = np.repeat(sizes, sizes)
    found = []
    short = np.flatnonzero((size > 1) & (size <= _SHORT_RUN))
    if len(short):
        table = np.zeros((len(key), len(PIVOTS)), np.int8)
        table[short] = np.bitwise_count(bits[short][:, None] ^ PIVOTS)
        for lag in range(1, _SHORT_RUN):
            i = short[short + lag < len(key)]
            i = i[key[i] == key[i + lag]]
            near = _near(bits, table, i, i + lag, max_bits)
            found.append((i[near], i[near] + lag))
    for k in np.flatnonzero(sizes > _SHORT_RUN):
        i, j = _group_links(bits[starts[k]:starts[k] + sizes[k]], max_bits)
        found.append((i + starts[k], j + starts[k]))
    i, j = (np.concatenate([f[n] for f in found] or [np.array([], int)]) for n in (0, 1))
    return pd.DataFrame({"u": node[i], "v": node[j]})


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``u``, ``v`` of nodes that connect all fingerprints within ``max_bits`` bits of each other.

    ``classes`` has one row per distinct fingerprint: ``bits`` and ``node``.
    Only fingerprints that share a block key meet. If more than ``GROUP_ROWS``
    share one, they are dealt out again by keys over their other bits. Small groups give each link;
    a large one gives a spanning forest of its links, never all pairs.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["key"].iloc[-1]
            split = int(np.searchsorted(batch["key"].to_numpy(), last))
            if split or (kept and kept[-1]["key"].iloc[-1] != last):
                yield _links(pd.concat([*kept, batch.iloc[:split]]), max_bits)
                kept = []
            kept.append(batch.iloc[split:])
        if kept:
            yield _links(pd.concat(kept), max_bits)

    masks = agreeing_masks((1 << 64) - 1, max_bits, blocks)
    keys = F.transform(F.lit(masks), lambda m: F.xxhash64(m, F.col("bits").bitwiseAND(m)))
    keyed = classes.select(F.posexplode(keys).alias("choice", "key"), "bits", "node")
    large = keyed.groupBy("key").count().filter(F.col("count") > GROUP_ROWS).select("key", F.lit(True).alias("is_large")).checkpoint()
    # Whoever shares a key differs in its other bits alone, so these are cut into blocks in turn.
    further = F.get(F.lit([agreeing_masks(~m, max_bits, blocks) for m in masks]), F.col("choice"))
    parts = F.transform(further, lambda m: F.xxhash64("key", m, F.col("bits").bitwiseAND(m)))
    keyed = keyed.join(large, "key", "left").select(F.explode(F.when(F.col("is_large"), parts).otherwise(F.array("key"))).alias("key"), "bits", "node")
    kind = classes.schema["node"].dataType.simpleString()
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(link, f"u {kind}, v {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``: the smallest ``doc_id`` reachable over fingerprints that
    differ in ``max_bits`` bits or fewer, itself included.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows give repeated results. A row without ``doc_id`` links
    others like any row; its group is null if no row of the group has an id. Other
    columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(classes.withColumn("node", F.col("bits")), max_bits))
    classes = classes.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(classes.join(firsts, "component").select("bits", "component_id"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest ``doc_id`` stays. Rows without an id and
    different rows that share one are documents of their own; rows without an
    id stay only where no other row of the group has one.
    """
    found = near_duplicates(docs.select(row_key(docs).alias("doc_id"), "text"), shingle_words, max_bits)
    leaders = found.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(row_key(docs).alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(leaders, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(load_table(spark, data_dir, "documents"))
