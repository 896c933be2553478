"""How far the vocabularies of a language's sources lie apart, and which terms set a source apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir
from tessera.sources.files import load_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10

#: Probabilities are whole numbers of billionths.
SCALE_DIGITS = 9

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"
_PARTS = "lang string, source string, part string, item string, value bigint"

#: Bytes of text whose pointers are sorted at once, and (term, source) counts that are compared at once.
_SLICE_BYTES = 1 << 23
_PART_ROWS = 1 << 18
_CELLS_AT_ONCE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = (_LOWER >= 97) & (_LOWER <= 122) | (_LOWER >= 128)
#: Masks that keep the first 0 to 8 bytes of a big-endian word.
_FIRST_BYTES = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], np.uint64)
_LONG_TERM = 64


def sort_terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pointers to the terms ``data[start:end]`` by the terms' bytes.

    Returns the order, and for each place in it whether a run of equal terms
    begins there. This is a multikey quicksort (Bentley and Sedgewick, 1997)
    that takes eight bytes as one key: pointers are sorted by their first key,
    then each slice of equal keys by the next. ``data`` must go on for eight
    bytes after the last term, and terms hold no zero bytes. The few terms that
    agree in their first 64 bytes are compared whole.
    """
    keys = np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))
    order, first = np.arange(len(starts)), np.zeros(len(starts), bool)
    slots, slices, depth = order.copy(), np.zeros(len(starts), np.int64), 0
    while len(slots):
        terms = order[slots]
        if depth < _LONG_TERM:
            left = ends[terms] - starts[terms] - depth
            key = keys[starts[terms] + depth].astype(np.uint64) & _FIRST_BYTES[np.minimum(left, 8)]
        else:
            left = np.zeros(len(terms), np.int64)
            whole = np.empty(len(terms), object)
            whole[:] = [data[s:e].tobytes() for s, e in zip(starts[terms], ends[terms])]
            key = np.unique(whole, return_inverse=True)[1]
        by = np.lexsort((key, slices)) if depth else np.argsort(key)
        order[slots], key, left = terms[by], key[by], left[by]
        begins = np.r_[True, (key[1:] != key[:-1]) | (slices[1:] != slices[:-1])]
        first[slots[begins]] = True
        heads = np.flatnonzero(begins)
        sizes = np.diff(np.r_[heads, len(key)])
        unsorted = np.repeat((sizes > 1) & (np.maximum.reduceat(left, heads) > 8), sizes)
        slots, slices, depth = slots[unsorted], np.cumsum(begins)[unsorted], depth + 8
    return order, first


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term, by language and source, plus a row without term for each source."""
    text = batch["text"].cast(pa.large_binary())
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    raw = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    data = np.concatenate([_LOWER[raw], np.zeros(8, np.uint8)])
    inside = _IN_TERM[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    edge[bounds] |= inside[bounds]
    starts = np.flatnonzero(edge)
    last = inside[:-1] & ~inside[1:]
    last[bounds[1:][bounds[1:] > 0] - 1] |= inside[bounds[1:][bounds[1:] > 0] - 1]
    ends = np.flatnonzero(last) + 1

    # Documents are numbered by source, so that each source is one run among the documents of a term.
    lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    by_group = np.argsort(group, kind="stable")
    number = np.empty_like(by_group)
    number[by_group] = np.arange(len(by_group))
    document = np.repeat(number, np.diff(np.searchsorted(starts, bounds)))

    order, first = sort_terms(data, starts, ends)
    pairs, n = np.unique((np.cumsum(first) - 1) * len(text) + document[order], return_counts=True)
    run, of = pairs // len(text), group[by_group][pairs % len(text)]
    heads = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (of[1:] != of[:-1])][:len(run)])
    docs = np.diff(np.r_[heads, len(run)])
    n = np.add.reduceat(n, heads) if len(heads) else n

    kept = order[first]
    lengths = ends[kept] - starts[kept]
    names = b"".join(data[s:e].tobytes() for s, e in zip(starts[kept], ends[kept]))
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    terms = pa.Array.from_buffers(pa.string(), len(kept), [None, pa.py_buffer(offsets), pa.py_buffer(names)])
    present = np.unique(group)
    of = np.r_[of[heads], present]
    none = np.zeros(len(present), np.int64)
    return pa.RecordBatch.from_arrays([
        lang.dictionary.take(pa.array(of // len(source.dictionary))), source.dictionary.take(pa.array(of % len(source.dictionary))),
        pa.concat_arrays([terms.take(pa.array(run[heads])), pa.nulls(len(present), pa.string())]),
        pa.array(np.r_[n, none]), pa.array(np.r_[docs, none])], ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents) of every term.

    Terms are runs of letters, where all characters beyond ASCII count as
    letters; only A-Z are put in lower case. Every language and source also has
    a row whose term is null and whose counts are 0. Each task sorts pointers
    to the terms of a few megabytes of text at a time and counts runs of equal
    ones, so what is shuffled is counts, not words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = batch["text"].cast(pa.large_binary())
            ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(batch) + 1]
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + _SLICE_BYTES, side="right")) - 1)
                yield _count_slice(batch.slice(at, to - at))
                at = to

    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return filled.mapInArrow(count, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(counts: np.ndarray, total: np.ndarray | int, vocabulary: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * vocabulary)), by long division in steps that fit a long."""
    whole, rest = np.zeros_like(counts), counts + 2
    for _ in range(SCALE_DIGITS // 3):
        more, rest = np.divmod(rest * 1000, total + 2 * vocabulary)
        whole = whole * 1000 + more
    return whole + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top_terms: int):
    def compare(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        """Sums of distances between sources over some terms of a language, and the best of these terms per source."""
        sources = sources.sort_values("source", ignore_index=True)
        names, totals = sources["source"].to_numpy(object), sources["total"].to_numpy(np.int64)
        vocabulary, everything = int(sources["vocabulary"].iloc[0]), int(sources["lang_total"].iloc[0])
        between, best = np.zeros((len(names), len(names)), np.int64), []
        row, words = pd.factorize(terms["term"], sort=True)
        column = pd.Index(names).get_indexer(terms["source"])
        by_row = np.argsort(row, kind="stable")
        row, column, n = row[by_row], column[by_row], terms["n"].to_numpy(np.int64)[by_row]
        step = max(1, _CELLS_AT_ONCE // len(names))
        for low in range(0, len(words), step):
            here = slice(*np.searchsorted(row, (low, low + step)))
            counts = np.zeros((min(step, len(words) - low), len(names)), np.int64)
            counts[row[here] - low, column[here]] = n[here]
            p, q = _share(counts, totals, vocabulary), _share(counts.sum(axis=1), everything, vocabulary)
            for s, name in enumerate(names):
                between[s] += _distance(p[:, s:s + 1], p).sum(axis=0)
                more = np.flatnonzero((counts[:, s] > 0) & (p[:, s] > q))
                value = _distance(p[more, s], q[more])
                top = np.argsort(-value, kind="stable")[:top_terms]
                best += [(name, "term", words[low + more[t]], value[t]) for t in top]
        pairs = [(a, "pair", b, between[i, j]) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
        found = pd.DataFrame(pairs + best, columns=["source", "part", "item", "value"])
        found.insert(0, "lang", sources["lang"].iloc[0])
        return found

    return compare


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their terms: ``lang, source, part, item, value, rank``.

    A language keeps the terms that occur in at least ``min_documents`` of its
    documents. A source's share p of a term is 1 + floor(10**9 * (count + 2) /
    (N + 2 V)), with V kept terms that occur N times in the source; q is the
    same for another source or the whole language. Their distance is
    floor((p - q)**2 / (p + q)). All arithmetic is exact.

    Rows with ``part`` 'pair' give the sum of distances to each other source of
    the language, 0 if no term is kept. Rows with ``part`` 'term' give the
    ``top_terms`` terms that the source uses more than the language does, by
    distance. ``rank`` counts from 1 by falling value, then by item.

    Null text, language and source are read as empty. Every row is a document,
    repeated ones too. Other columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({"everywhere": F.sum("docs").over(of_term), "leads": F.min("source").over(of_term) == F.col("source")})
    counts = counts.filter(F.col("term").isNull() | (F.col("everywhere") >= min_documents)).select("lang", "source", "term", "n", "leads").checkpoint()
    by_source = counts.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count("term").alias("rows"), F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("new"))
    langs = by_source.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("new").alias("vocabulary"),
                                          F.ceil((F.sum("rows") + 1) / _PART_ROWS).alias("parts"))
    # Terms are dealt into parts of bounded size; each part meets all sources of its language.
    dealt = F.pmod(F.xxhash64("term"), F.col("parts")).alias("deal")
    terms = counts.filter("term IS NOT NULL").join(langs, "lang").select("lang", dealt, "term", "source", "n")
    sources = by_source.join(langs, "lang").withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    sources = sources.select("lang", "deal", "source", "total", "lang_total", "vocabulary").toDF(
        "lang", "deal", "source", "total", "lang_total", "vocabulary")
    found = terms.groupBy("lang", "deal").cogroup(sources.groupBy("lang", "deal")).applyInPandas(_compare(top_terms), _PARTS)
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", place).filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of the whole ``documents`` table."""
    return source_divergence(load_table(spark, data_dir, "documents"))


#: What ``run_source_divergence`` returns, for DuckDB. Sums stay exact in wide integers.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS c FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10),
langs AS (SELECT lang, count(*) AS v, sum(c) AS n FROM kept GROUP BY ALL),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, coalesce(sum(c), 0) AS n FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (SELECT s.lang, s.source, k.term, coalesce(t.c, 0) AS c, 1 + 1000000000 * (coalesce(t.c, 0) + 2) // (s.n + 2 * l.v) AS p,
        1 + 1000000000 * (k.c + 2) // (l.n + 2 * l.v) AS q
    FROM sizes s JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts t ON (t.lang, t.source, t.term) = (s.lang, s.source, k.term)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value FROM sizes a JOIN sizes b ON a.lang = b.lang AND a.source != b.source
        LEFT JOIN pairs p ON (p.lang, p.source, p.item) = (a.lang, a.source, b.source)
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE c > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""
