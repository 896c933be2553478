"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 5

#: A negative scores from this share of the positive's score up to all of it, in hundredths.
LEAST_PERCENT = 80

#: Components in a block of candidates and in a block of anchors, and scores that are held at once.
CANDIDATE_VALUES = 1 << 19
ANCHOR_VALUES = 1 << 17
_SCORES_AT_ONCE = 1 << 21

#: Whole numbers up to 2**53 are exact in a double.
_EXACT_BITS = 53


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors: a row for each anchor, a column for each candidate.

    Kronecker substitution: components are made non-negative by a bias, and
    those of several candidates are put into separate fields of one wide
    integer, so that a single multiplication by the anchor's component serves
    them all. No sum over components leaves its field; the bias is taken out of
    the fields afterwards. Wide integers are held in doubles, of which a matrix
    product is exact up to 53 bits. Components too large for that are split
    into high and low digits first.
    """
    size, fewest = anchors.shape[1], (anchors.min(initial=0), candidates.min(initial=0))
    spans = [int(x.max(initial=0)) - int(low) for x, low in zip((anchors, candidates), fewest)]
    width = (size * spans[0] * spans[1]).bit_length()
    if width > _EXACT_BITS:
        wider = int(spans[1] > spans[0])
        digits = spans[wider].bit_length() // 2
        both = [anchors, candidates]
        high, low = both[:], both[:]
        high[wider], low[wider] = both[wider] >> digits, both[wider] & (1 << digits) - 1
        return (packed_scores(*high) << digits) + packed_scores(*low)
    fields = max(_EXACT_BITS // max(width, 1), 1) if width else 1
    per = -(-len(candidates) // fields)
    shifted = np.zeros((fields * per, size))
    shifted[:len(candidates)] = candidates - fewest[1]
    wide = np.tensordot(2.0 ** (width * np.arange(fields)), shifted.reshape(fields, per, size), 1)
    sums = ((anchors - fewest[0]).astype(float) @ wide.T).astype(np.int64)
    scores = np.concatenate([sums >> f * width & (1 << width) - 1 for f in range(fields)], axis=1)[:, :len(candidates)]
    # (a - low)(c - least) is ac - least a - low c + low least for each component.
    scores += fewest[1] * anchors.sum(axis=1)[:, None]
    scores += fewest[0] * candidates.sum(axis=1) - size * fewest[0] * fewest[1]
    return scores


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(vectors), -1) if len(values) else np.zeros((len(vectors), 0), np.int64)


def _in_order(row: np.ndarray, column: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Puts hits in order of rows, then falling scores; columns are in order already."""
    return np.lexsort((column, -score, row))


def _positives(count: int):
    def best(anchors: pa.Table, others: pa.Table) -> pa.Table:
        """The best candidates of a block for each anchor, which all have its label."""
        others = others.sort_by("vec_id")
        ids, names = others["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        a, c, found = _matrix(anchors["vector"]), _matrix(others["vector"]), []
        step = max(1, _SCORES_AT_ONCE // max(len(ids), 1))
        for at in range(0, len(names) if len(ids) else 0, step):
            scores = packed_scores(a[at:at + step], c)
            # The anchor itself may be among the best, so one more is needed.
            least = np.partition(scores, max(len(ids) - count - 1, 0), axis=1)[:, max(len(ids) - count - 1, 0)]
            row, column = np.nonzero(scores >= least[:, None])
            other = ids[column] != names[at + row]
            row, column = row[other], column[other]
            order = _in_order(row, column, scores[row, column])
            row, column = row[order], column[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, column = row[place < count], column[place < count]
            found.append((names[at + row], ids[column], scores[row, column]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return best


def _negatives(count: int, least_percent: int):
    def best(anchors: pa.Table, others: pa.Table) -> pa.Table:
        """The best candidates of a block for each anchor and positive, among those of other labels within its bounds."""
        others = others.sort_by("vec_id")
        ids, labels = others["vec_id"].to_numpy(), others["label"].combine_chunks().to_numpy(zero_copy_only=False)
        names, of = anchors["vec_id"].to_numpy(), anchors["label"].combine_chunks().to_numpy(zero_copy_only=False)
        positives = anchors["positives"].combine_chunks()
        bounds, flat = positives.offsets.to_numpy() - positives.offsets[0].as_py(), positives.flatten()
        positive_ids, high = (flat.field(k).to_numpy() for k in ("positive_id", "positive_score"))
        # The least whole score that is not below the given share; Python's integers don't overflow.
        low = np.array([-(-least_percent * int(p) // 100) for p in high], np.int64)
        a, c, found = _matrix(anchors["vector"]), _matrix(others["vector"]), []
        step = max(1, _SCORES_AT_ONCE // max(len(ids), 1))
        for at in range(0, len(names) if len(ids) else 0, step):
            scores = packed_scores(a[at:at + step], c)
            mine = slice(bounds[at], bounds[min(at + step, len(names))])
            owner = np.repeat(np.arange(len(scores)), np.diff(bounds[at:at + step + 1]))
            top, bottom = np.full(len(scores), -1), np.zeros(len(scores), np.int64)
            np.maximum.at(top, owner, high[mine])
            bottom[:] = top
            np.minimum.at(bottom, owner, low[mine])
            row, column = np.nonzero((scores <= top[:, None]) & (scores >= bottom[:, None]) & (labels != of[at:at + step, None]))
            score = scores[row, column]
            order = _in_order(row, column, score)
            row, column, score = row[order], column[order], score[order]
            # Hits of a row lie in falling order, so those of a positive are a slice of them.
            for p, anchor in zip(range(mine.start, mine.stop), owner):
                first, end = np.searchsorted(row, (anchor, anchor + 1))
                falling = -score[first:end]
                begin, stop = np.searchsorted(falling, -high[p]), np.searchsorted(falling, -low[p], side="right")
                hits = slice(first + begin, first + min(stop, begin + count))
                n = max(hits.stop - hits.start, 0)
                found.append((np.repeat(names[at + anchor], n), np.repeat(positive_ids[p], n), np.repeat(high[p], n),
                              ids[column[hits]], score[hits]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return best


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({name: np.concatenate([f[k] for f in found] or [np.array([], np.int64)]).astype(np.int64)
                     for k, name in enumerate(names)})


def _dealt(rows: DataFrame, own: str, others: str, own_parts: Column, other_parts: Column) -> DataFrame:
    """Every row in one part of its own side, and once for each part of the other side."""
    dealt = rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), own_parts), others: F.explode(F.sequence(F.lit(0).cast("long"), other_parts - 1))})
    # New names for the columns tell the two sides apart, which come from the same rows.
    return dealt.toDF(*dealt.columns)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Negatives that are hard to tell from the positives of each anchor, from ``vec_id``, ``embedding`` and ``label``.

    Components become whole numbers, floor(scale * x); a score is an inner
    product of these. An anchor's positives are the ``positives`` best other
    rows of its label. For each of them the ``negatives`` best rows of other
    labels are taken that score no more than the positive and at least
    ``least_percent`` hundredths of it. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. ``is_anchor`` is a condition on
    the columns of ``rows``.

    Every anchor is scored against every row, in blocks of bounded size: its
    own label's rows first, then the others. Nothing else than the best of each
    block is passed on.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Of rows that share an id, the one with the smallest
    label and vector does. Vectors that are shorter than the longest end in
    zeros. Components so large that a score might not fit a long are held at
    the largest that are safe. Other columns are ignored; an empty table gives
    no rows.
    """
    shared_dir(rows.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(math.inf)))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    size = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    most = float(min(math.isqrt(2**62 // max(size, 1)), 2**31 - 1))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("int"))
    padded = F.concat(whole, F.array_repeat(F.lit(0), F.lit(size) - F.size("embedding")))
    usable = usable.select("vec_id", F.struct("label", padded.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    usable = usable.groupBy("vec_id").agg(F.min("row").alias("row")).select(F.col("vec_id").cast("long").alias("vec_id"), "row.*").checkpoint()

    def blocks(n: Column, values: int) -> Column:
        return F.greatest(F.ceil(n * max(size, 1) / values), F.lit(1)).cast("long")

    sizes = usable.groupBy("label").agg(blocks(F.count("*"), CANDIDATE_VALUES).alias("parts"),
                                        blocks(F.count_if("is_anchor"), ANCHOR_VALUES).alias("anchor_parts"))
    labelled = usable.join(sizes, "label")
    key = ["label", "anchor_part", "part"]
    own = _dealt(labelled.filter("is_anchor"), "anchor_part", "part", F.col("anchor_parts"), F.col("parts")).select(*key, "vec_id", "vector")
    others = _dealt(labelled, "part", "anchor_part", F.col("parts"), F.col("anchor_parts")).select(*key, "vec_id", "vector")
    found = own.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    found = found.withColumn("place", place).filter(F.col("place") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = usable.filter("is_anchor").join(found, "vec_id").checkpoint()

    parts, anchor_parts = (blocks(F.lit(x.count()), values) for x, values in ((usable, CANDIDATE_VALUES), (anchors, ANCHOR_VALUES)))
    key = ["anchor_part", "part"]
    own = _dealt(anchors, "anchor_part", "part", anchor_parts, parts).select(*key, "vec_id", "label", "vector", "positives")
    others = _dealt(usable, "part", "anchor_part", parts, anchor_parts).select(*key, "vec_id", "label", "vector")
    found = own.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(
        _negatives(negatives, least_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
