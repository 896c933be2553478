"""Find passages of benchmark items in documents, so that evaluation stays honest."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import PUNCTUATION, word_count, words
from tessera.session import shared_dir
from tessera.sources.files import load_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

#: The item side is broadcast up to this size and shuffled beyond it.
BROADCAST_BYTES = 32 << 20


def _folded(text: str | Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _shingles(rows: DataFrame, column: str, length: int, *keep: str) -> DataFrame:
    """``keep``, ``position`` (from 0) and ``shingle`` (a hash of ``length`` words) for each place in ``column``.

    Words are hashed in lower case. That joins a few more letters than A-Z, so
    equal shingles are candidates only.
    """
    shifted = [F.slice(column, i + 1, F.greatest(F.size(column) - length + 1, F.lit(0))).alias(f"w{i}") for i in range(length)]
    placed = rows.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("position", "at"))
    return placed.select(*keep, "position", F.xxhash64(*(F.lower(f"at.w{i}") for i in range(length))).alias("shingle"))


def _sized(side: DataFrame, size: Column) -> tuple[DataFrame, bool]:
    """``side``, checkpointed, with a broadcast hint if its measured size allows one, and whether it has the hint."""
    side = side.checkpoint()
    small = (side.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES
    return F.broadcast(side) if small else side, small


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct ``window`` (an array of words) of ``items`` with the ``items`` it comes from, as strings.

    An item gives all its runs of ``window_words`` words, or its whole word
    sequence if that is shorter. Items without words give none.
    """
    split = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(_folded("text"), PUNCTUATION).alias("words"))
    split = split.filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    placed = split.select("item", "words", F.explode(starts).alias("start"))
    return placed.groupBy(F.slice("words", F.col("start"), window_words).alias("window")).agg(
        F.collect_set("item").alias("items"))


def _candidates(docs: DataFrame, windows: DataFrame, length: int) -> tuple[DataFrame, bool]:
    """Places in ``docs`` where a window may occur, found by the window's rarest shingle, and whether it does in all of them.

    All shingles of a window must be in a document that contains it. In an order
    by rarity a prefix of one shingle is therefore enough to find every such
    document. A window whose rarest shingle is in no document is dropped.

    If the windows are broadcast, places are verified where they are found. A
    shuffle would have to send a document's words with each of its shingles.
    """
    parts = _shingles(windows, "window", length, "window", "items").checkpoint()
    known, _ = _sized(parts.select("shingle").distinct(), F.lit(16))
    in_docs = _shingles(docs, "words", length, "doc_id", "text_key", "n_words", "words")
    counts = in_docs.join(known, "shingle").groupBy("shingle").agg(F.count("*").alias("found"))
    rarest = F.min_by(F.struct("shingle", "position", "items"), F.struct("found", "shingle", "position"))
    complete = F.count("found") == F.size("window") - length + 1
    prefixes = (parts.join(counts, "shingle", "left").groupBy("window").agg(rarest.alias("least"), complete.alias("complete"))
                .filter("complete").select("window", "least.items", "least.shingle", F.col("least.position").alias("offset")))
    prefixes, small = _sized(prefixes, F.length(F.array_join("window", " ")) + F.length(F.array_join("items", " ")) + 64)
    start = F.col("position") - F.col("offset")
    placed = in_docs.join(prefixes, "shingle").filter((start >= 0) & (start + F.size("window") <= F.col("n_words")))
    if small:
        # Joined by spaces, which no word has: a lambda over the words would keep the join from being compiled with
        # the shingles before it, and each shingle would get a copy of the words.
        passage = F.array_join(F.slice("words", start + 1, F.size("window")), " ")
        placed = placed.filter(_folded(passage) == F.array_join("window", " "))
    return placed.select("doc_id", "text_key", start.alias("start"), F.size("window").alias("length"), "items", "window"), small


def _matched(docs: DataFrame, items: DataFrame, keep: list[str], window_words: int, shingle_words: int) -> DataFrame:
    """Results for each row of ``docs``, beside the columns ``keep`` packed as ``row``."""
    shared_dir(docs.sparkSession)
    # Two hashes, since they alone tell the texts of rows with the same id apart.
    text_key = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias("text_key")
    keyed = docs.select(F.struct(*keep).alias("row"), "doc_id", "text", text_key, word_count(F.col("text"), PUNCTUATION).alias("n_words"))
    windows = item_windows(items, window_words).checkpoint()
    split = docs.filter("text IS NOT NULL").select("doc_id", text_key, words(F.col("text"), PUNCTUATION).alias("words"))
    split = split.withColumn("n_words", F.size("words"))
    long_enough = F.size("window") >= shingle_words
    places, verified = _candidates(split, windows.filter(long_enough), shingle_words)
    if not windows.filter(~long_enough).isEmpty():
        short, short_verified = _candidates(split, windows.filter(~long_enough), 1)
        places, verified = places.union(short), verified and short_verified
    places = places.groupBy(F.col("doc_id").alias("place_id"), F.col("text_key").alias("place_key")).agg(
        F.collect_set(F.struct("start", "length", "items", *([] if verified else ["window"]))).alias("hits"))

    same = F.col("doc_id").eqNullSafe(F.col("place_id")) & (F.col("text_key") == F.col("place_key"))
    joined = keyed.join(places, same, "left")
    if not verified:
        joined = joined.withColumn("words", F.when(F.col("hits").isNotNull(), words(_folded("text"), PUNCTUATION))).withColumn(
            "hits", F.filter("hits", lambda p: F.slice("words", p.start + 1, p.length) == p.window))
    covered = F.aggregate(
        F.array_sort(F.transform("hits", lambda h: F.struct(h.start.alias("a"), (h.start + h.length).alias("b")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, h: F.struct((done.n + F.greatest(h.b - F.greatest(h.a, done.end), F.lit(0))).alias("n"),
                                 F.greatest(h.b, done.end).alias("end")),
        lambda done: done.n.cast("long"))
    found = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    result = joined.select("row", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
                           F.coalesce(found, F.array().cast("array<string>")).alias("found_items"))
    return result.withColumn("contaminated", F.col("n_hit") > 0)


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``text``) occurs in ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of an
    item's window), ``found_items`` (ids of the items with occurring windows,
    sorted as strings) and ``contaminated``. Words are runs of ASCII letters,
    digits and characters beyond ASCII; A-Z equal a-z.

    A null text has no words. Repeated rows give repeated results. An item
    without an id counts as one with an empty id. Without items nothing is
    contaminated. Other columns are ignored.
    """
    return _matched(docs, items, ["doc_id"], window_words, shingle_words).select(
        "row.doc_id", "n_words", "n_hit", "found_items", "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no window of ``items``, with all their columns."""
    return _matched(docs, items, docs.columns, window_words, shingle_words).filter("NOT contaminated").select("row.*")


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table, with the item ids as a digest."""
    found = contamination(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), "contaminated")
