"""Toxicity scores from a learned lexicon that also matches misspelled terms."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import held_out
from tessera.llm.text import words
from tessera.sources.files import load_table

#: The lexicon and the weights are fitted on so many labelled documents at most.
MAX_LABELLED = 20_000
MIN_DOCUMENTS = 4
STEM_LETTERS = range(4, 9)

#: Words shorter than this must match exactly; longer ones may have one edit.
FUZZY_LETTERS = 5

#: Characters on either side of a term that are searched for signs of quotation.
CONTEXT_CHARS = 80
QUOTE_MARKS = "\"“”„«»‹›"
CITING = frozenset("""
    said says called word term quote quoted sagte sagt nannte wort begriff dijo dice llamó palabra término
    dit disait appelé mot terme cité
""".split())

_TOKEN = re.compile(r"[^\W_]+")
_CACHED_WORDS = 500_000


class Lexicon:
    """Weighted terms in a trie, matched by a Levenshtein automaton that walks the trie.

    A term that ends in ``*`` is a stem and matches every word that begins with
    it. A whole word of ``FUZZY_LETTERS`` or more also matches with one letter
    left out, added or changed, or with two neighbours swapped. Words that leave the trie are given up at once.
    """

    def __init__(self, terms: dict[str, float]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.word, self.stem, self.fuzzy = [0.0], [0.0], [0.0]
        for term, weight in terms.items():
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    for weights in (self.word, self.stem, self.fuzzy):
                        weights.append(0.0)
                node = self.children[node][letter]
            kind = self.stem if term.endswith("*") else self.word
            kind[node] = weight
            if kind is self.word and len(term) >= FUZZY_LETTERS:
                self.fuzzy[node] = weight
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.stem_weights: list[float] = []
        self.start = self._number({(0, 0, "")})
        self.known: dict[str, float] = {}

    def _number(self, places: set[tuple[int, int, str]]) -> int:
        """The number of the automaton's state at ``places``, with those reached by leaving a letter out.

        A place is a node, the edits so far, and the letter that must follow to complete a swap.
        """
        state = frozenset(places | {(child, 1, "") for node, edits, _ in places if not edits for child in self.children[node].values()})
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.stem_weights.append(max([0.0, *(self.stem[node] for node, edits, _ in state if not edits)]))
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, awaited in self.states[state]:
            if awaited:
                if letter == awaited:
                    after.add((node, 1, ""))
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits, ""))
            if not edits:
                after.add((node, 1, ""))
                for other, child in self.children[node].items():
                    after.add((child, 1, ""))
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1, other))
        self.moves[state][letter] = found = self._number(after)
        return found

    def weight(self, word: str) -> float:
        """The largest weight of a term that ``word`` matches; 0 if there is none."""
        found = self.known.get(word)
        if found is not None:
            return found
        state, found = self.start, 0.0
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if not self.states[state]:
                break
            if self.stem_weights[state] > found:
                found = self.stem_weights[state]
        ends = (self.fuzzy[node] if edits else self.word[node] for node, edits, awaited in self.states[state] if not awaited)
        if len(self.known) >= _CACHED_WORDS:
            self.known.clear()
        self.known[word] = found = max(found, max(ends, default=0.0))
        return found


def _is_quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks enclose a term within its context window, or a word for citing precedes it."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    enclosed = sum(map(before.count, QUOTE_MARKS)) % 2 == 1 and any(mark in after for mark in QUOTE_MARKS)
    return enclosed or bool(CITING.intersection(_TOKEN.findall(before)[-3:]))


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Largest weight, weight sum and density of abusive terms, then largest weight and sum of quoted ones."""
    text = (text or "").lower()
    tokens = _TOKEN.findall(text)
    hits = {word: weight for word in set(tokens) if (weight := lexicon.weight(word))}
    sums, most = [0.0, 0.0], [0.0, 0.0]
    if hits:
        for match in _TOKEN.finditer(text):
            if weight := hits.get(match[0]):
                quoted = _is_quoted(text, match.start(), match.end())
                sums[quoted] += weight
                most[quoted] = max(most[quoted], weight)
    return [most[0], np.log1p(sums[0]), 100 * sums[0] / (len(tokens) + 50), most[1], np.log1p(sums[1])]


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Words and stems that mark toxic texts, with smoothed log-odds, from ``text`` and ``toxic``.

    Stems that occur in no other texts than a longer stem or word are left out.
    """
    split = F.array_distinct(words(F.lower("text"), r"[^\p{L}]+"))

    def stems_of(size: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) >= size), lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    stems = F.flatten(F.array(*map(stems_of, STEM_LETTERS)))
    terms = labelled.select("toxic", split.alias("words")).select(
        "toxic", F.explode(F.array_distinct(F.concat(F.filter("words", lambda w: F.length(w) >= STEM_LETTERS[0]), stems))).alias("term"))
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = terms.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    odds = F.log((F.col("bad") + 0.1) / (toxic + 1)) - F.log((F.col("good") + 0.1) / (clean + 1))
    found = counts.filter(F.col("bad") >= MIN_DOCUMENTS).withColumn("weight", odds).filter("weight > 2.5")
    found = {r.term: r for r in found.collect()}
    needless = {stem for term, r in found.items() for n in STEM_LETTERS if (stem := f"{term[:n]}*") != term and n <= len(term.rstrip("*"))
                and stem in found and (found[stem].bad, found[stem].good) == (r.bad, r.good)}
    return {term: r.weight for term, r in found.items() if term not in needless}


def _fit(features: np.ndarray, toxic: np.ndarray, rounds: int = 30, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _chance(x @ weights)
        slope = x.T @ (p - toxic) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return weights


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Toxicity of each row of ``docs`` (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from 0.5 on). Labels of held-out documents are never used. Beyond
    ``max_labelled`` the labels with the smallest hashes are taken.

    Null and empty texts are scored like texts without abusive terms. Repeated
    rows give repeated results; other columns are ignored. Without labels every
    score is 0.5.
    """
    known = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    lexicon = Lexicon(learn_terms(labelled))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(text, lexicon) for text in batch["text"]]
            yield pd.DataFrame({"features": found, "toxic": batch["toxic"]})

    rows = labelled.mapInPandas(features, "features array<double>, toxic int").toPandas()
    weights = _fit(np.array(rows["features"].tolist()).reshape(-1, 5), rows["toxic"].to_numpy(float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.array([text_features(text, lexicon) for text in batch]).reshape(-1, 5)
            yield pd.Series(_chance(np.c_[found, np.ones(len(found))] @ weights))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table."""
    return score_toxicity(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
