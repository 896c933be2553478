"""Hard negatives against plain Python over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, part string, row int, positives int"


def brute_force(rows, anchors_every, least=80, scale=256):
    usable = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(scale * x) for x in vector])

    def best(scores):
        return sorted(scores, key=lambda s: (-s[1], s[0]))[:5]

    found = set()
    for a, (label, vector) in usable.items():
        if a % anchors_every:
            continue
        scores = [(b, sum(x * y for x, y in zip(vector, v)), other == label) for b, (other, v) in usable.items() if b != a]
        for p, high, _ in best(s for s in scores if s[2]):
            near = [(n, s) for n, s, same in scores if not same and least * high <= 100 * s <= 100 * high]
            found |= {(a, p, rank, n, high, s) for rank, (n, s) in enumerate(best(near), 1)}
    return found


def rows_of(count, size, labels, seed):
    random = np.random.default_rng(seed)
    # Few distinct values, so that many scores tie.
    vectors = random.integers(0, 4, (count, size)) / 8
    return [(i, int(random.integers(labels)), [float(x) for x in v], "x", i, None) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block", [None, 60])
def test_equal_to_all_pairs(spark, monkeypatch, block):
    """Ties, rows that take no part, columns with names used inside, and one label that holds most rows."""
    if block:
        monkeypatch.setattr(hn, "CANDIDATE_VALUES", block)
        monkeypatch.setattr(hn, "ANCHOR_VALUES", block // 4)
    rows = rows_of(300, 6, 3, 1)
    rows = [(i, 0 if i % 3 else label, *rest) for i, label, *rest in rows]
    rows += [(1000, None, [1.0] * 6, None, None, None), (1001, 1, None, None, None, None), (1002, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], None, None, None),
             (1003, 1, [math.nan] * 6, None, None, None), (1004, 1, [math.inf] * 6, None, None, None), (None, 1, [1.0] * 6, None, None, None),
             (1005, 7, [0.5] * 6, None, None, None), (1010, 1, [-0.3] * 6, None, None, None)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows, 10)


def test_repeated_ids_and_short_vectors(spark):
    rows = [(0, 1, [1.0, 1.0]), (0, 2, [9.0, 9.0]), (1, 1, [1.0]), (2, 2, [1.0, 0.0]), (3, 2, [])]
    found = hn.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 65536)]


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("low,high", [(0, 1), (-3, 3), (-300, 200), (-2**20, 2**20), (-2**28, 2**28), (5, 6)])
def test_packed_scores_are_exact(low, high):
    random = np.random.default_rng(7)
    a, c = (random.integers(low, high, (n, 16)) for n in (5, 23))
    want = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in c] for r in a]
    assert hn.packed_scores(a, c).tolist() == want
