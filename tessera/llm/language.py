"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.files import load_table

FEATURES = 1 << 13
CENTROIDS = 4

#: Labelled texts per language that the centroids are fitted on; document frequencies count all labelled texts.
SAMPLE_PER_LANGUAGE = 1000

#: A text is in none of the languages if its cosine is below this share of what texts of the nearest language reach.
MIN_SHARE = 0.4

UNKNOWN = "und"

_CHARS_AT_ONCE = 1 << 20


@cache
def _folding() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it isn't a letter."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for c in map(chr, range(sys.maxunicode + 1)):
        if c.isalpha():
            table[ord(c)] = ord(c.lower()[0])
    return table


def ngram_counts(text: str | None, features: int = FEATURES) -> np.ndarray | None:
    """Counts of hashed letter n-grams (1 to 3, with word ends) of the whole text; None if it has no letter."""
    counts = np.zeros(features, np.int64)
    text = text or ""
    letters = False
    for start in range(0, len(text), _CHARS_AT_ONCE):
        codes = np.frombuffer(text[start:start + _CHARS_AT_ONCE].encode("utf-32-le"), np.uint32)
        codes = np.r_[np.uint32(32), _folding()[codes], np.uint32(32)]
        is_letter = codes != 32
        letters |= bool(is_letter.any())
        codes = codes[is_letter | np.r_[True, is_letter[:-1]]]
        pairs = codes[1:] * np.uint32(0x9E3779B1) + codes[:-1] * np.uint32(0x85EBCA6B)
        triples = pairs[1:] * np.uint32(0xC2B2AE35) + codes[:-2] * np.uint32(0x27D4EB2F)
        for grams in (codes * np.uint32(0x165667B1), pairs, triples):
            counts += np.bincount((grams >> np.uint32(7)) % features, minlength=features)
    return counts if letters else None


@dataclass
class LanguageModel:
    """Weights per n-gram, unit centroids and the :func:`_reach` of each one's language.

    Its size depends on the number of languages, not on the corpus.
    """

    languages: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language of the centroid with the largest cosine, that cosine, and whether it is near enough to be believed.

        Texts without letters are ``und`` with 0. The cosine of a text grows with
        the root of its number of distinct n-grams, up to that of typical texts.
        """
        counts = ngram_counts(text, len(self.idf))
        if counts is None or not len(self.languages):
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ _unit(counts, self.idf)
        best = int(cosines.argmax())
        per_root, typical = self.reach[best]
        least = MIN_SHARE * min(per_root * np.sqrt(np.count_nonzero(counts)), typical)
        return str(self.languages[best]), float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= least)


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = (np.log1p(counts) * idf).astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centres that each stand for vectors of similar direction."""
    centres = [vectors.mean(axis=0)]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[(vectors @ np.array(centres).T).max(axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        nearest = (vectors @ centres.T).argmax(axis=1)
        for c in np.unique(nearest):
            centres[c] = vectors[nearest == c].mean(axis=0)
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


def _reach(vectors: np.ndarray, k: int) -> list[float]:
    """How near texts of a language come to centroids fitted without them.

    A low quantile of the cosine per root of the number of distinct n-grams, and
    the median cosine; zeros if there are too few texts to tell.
    """
    if len(vectors) < 2:
        return [0.0, 0.0]
    halves = vectors[::2], vectors[1::2]
    cosines = np.concatenate([(a @ _cluster(b, k).T).max(axis=1) for a, b in (halves, halves[::-1])])
    roots = np.sqrt(np.count_nonzero(np.concatenate(halves), axis=1))
    return [float(np.quantile(cosines / roots, 0.01)), float(np.median(cosines))]


def train_language_model(labelled: DataFrame, features: int = FEATURES, centroids: int = CENTROIDS,
                         sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) that have text and language.

    Document frequencies come from all rows. The centroids are clustered, in one
    task per language, on the ``sample`` texts of each language whose hashes are
    smallest, a choice that stays the same in every run. Only about twice as many
    reach that task, however many there are. The number of texts per language is
    broadcast: like the model, it has one entry for each language.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(features, np.int64), 0
        for batch in batches:
            for counts in (ngram_counts(text, features) for text in batch["text"]):
                if counts is not None:
                    found += counts > 0
                    rows += 1
        yield pd.DataFrame({"gram": np.r_[-1, np.arange(features)], "found": np.r_[rows, found]})

    totals = labelled.select("text").mapInPandas(frequencies, "gram int, found long").groupBy("gram").agg(F.sum("found"))
    document_counts = np.zeros(features + 1)
    for gram, found in totals.collect():
        document_counts[gram] = found
    idf = np.log((1 + document_counts[-1]) / (1 + document_counts[:-1])) + 0.1

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counted = [c for c in (ngram_counts(text, features) for text in sorted(rows["text"])) if c is not None]
        vectors = np.array([_unit(c, idf) for c in counted])
        found = _cluster(vectors, centroids) if counted else []
        return pd.DataFrame({"lang": key[0], "centroid": [c.tolist() for c in found], "reach": [_reach(vectors, centroids)] * len(found)})

    key = F.xxhash64("doc_id", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).select(F.col("lang").alias("of"), F.lit(2.0 * sample) / F.col("n"))
    likely = labelled.join(F.broadcast(sizes.toDF("of", "share")), F.col("lang") == F.col("of")).filter(
        F.pmod(key, F.lit(1 << 30)) < F.col("share") * (1 << 30))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod(key, F.lit(1 << 30)), key))
    chosen = likely.withColumn("rank", rank).filter(F.col("rank") <= sample).select("text", "lang")
    fitted = chosen.groupBy("lang").applyInPandas(fit, "lang string, centroid array<float>, reach array<double>").orderBy("lang").collect()
    return LanguageModel(np.array([r.lang for r in fitted]), idf.astype(np.float32),
                         np.array([r.centroid for r in fitted], np.float32).reshape(-1, features),
                         np.array([r.reach for r in fitted]).reshape(-1, 2))


def identify(texts: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``accepted`` for each text."""

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang", "score", "accepted"])

    return predict(texts)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of each row of ``docs`` (``doc_id``, ``text``, ``lang``), learned from the rows not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted``.
    A text that is null or has no letter is ``und`` with score 0 and never
    accepted, as is every text if no row has a label. Repeated rows give
    repeated results; other columns are ignored.
    """
    model = train_language_model(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is near a language that their labels teach, with all their columns."""
    model = train_language_model(docs)
    found = docs.select(F.struct("*").alias("row"), identify(F.col("text"), model).alias("found"))
    return found.filter("found.accepted").select("row.*")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table."""
    return identify_languages(load_table(spark, data_dir, "documents"))
