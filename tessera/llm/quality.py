"""Rules on the words and lines of a text, and on lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import words
from tessera.sources.files import load_table

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_SHARE = 0.2

#: A line is boilerplate if it is in more distinct documents of its host than this, however large the host is.
MAX_LINE_DOCUMENTS = 20

#: A document is depleted if less than this share of its words is left, or too few words.
MIN_WORDS_LEFT = 0.3


def _covered(starts: Column, length: int) -> Column:
    """How many places lie in stretches of ``length`` that begin at the sorted ``starts``."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, i: F.struct((done.n + length - F.greatest(done.end - i, F.lit(0))).alias("n"), (i + length).alias("end")),
        lambda done: done.n)


def text_rules(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts over each whole ``text``, beside the columns ``keep``; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words`` (words in runs of five that occur twice or more) and
    ``base_failed``. Runs are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(*keep, text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    last = F.greatest(F.size("words") - REPEAT_WORDS + 1, F.lit(0))
    runs = F.arrays_zip(*(F.slice("words", i + 1, last).alias(f"w{i}") for i in range(REPEAT_WORDS)))
    rows = rows.withColumn("runs", F.transform(runs, lambda run: F.xxhash64(run)))
    in_order = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), in_order))
    beside = F.arrays_zip(F.col("sorted").alias("at"), F.slice("sorted", 2, F.size("sorted")).alias("next"),
                          F.concat(F.slice("sorted", 1, 1), F.col("sorted")).alias("last"))
    repeated = F.filter(beside, lambda x: (x["at"].run == x["next"].run) | (x["at"].run == x["last"].run) & (x["at"].i != x["last"].i))
    covered = _covered(F.array_sort(F.transform(repeated, lambda x: x["at"].i)), REPEAT_WORDS)
    counts = rows.select(
        *keep, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words")))


#: A number that stands alone; digits within a word belong to the word.
NUMBER = r"(?=[0-9])(?<![\p{L}\p{N}])[0-9]++(?!\p{L})"


def _line_key(line: Column) -> Column:
    """A hash that is the same for lines that differ only in case, numbers or outer white space."""
    return F.xxhash64(F.regexp_replace(F.lower(F.btrim(line, F.lit(" \t\r\x0b\x0c"))), NUMBER, "0"))


def _document_lines(docs: DataFrame) -> DataFrame:
    """One row per document, host and distinct normalised line, with the words it holds in the document."""
    keyed = F.transform(F.split("text", "\n"), lambda line: F.struct(
        _line_key(line).alias("line"), F.size(words(line)).alias("words")))
    exploded = docs.filter("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("source", F.lit("")).alias("host"), F.explode(keyed).alias("at"))
    return exploded.filter("at.words > 0").groupBy("doc_id", "text_key", "host", "at.line").agg(F.sum("at.words").alias("words"))


def frequent_lines(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """``host`` and ``line`` (a hash) of lines in more than ``max_documents`` distinct documents of a host."""
    found = _document_lines(docs).groupBy("host", "line").agg(F.count("*").alias("found"))
    return found.filter(F.col("found") > max_documents).select("host", "line")


def line_losses(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, removed ``lines`` and ``words_removed`` of documents that hold frequent lines."""
    return _document_lines(docs).join(frequent, ["host", "line"]).groupBy("doc_id", "text_key").agg(
        F.collect_set("line").alias("lines"), F.sum("words").alias("words_removed"))


def _depleted(n_words: Column, removed: Column) -> Column:
    left = n_words - F.coalesce(removed, F.lit(0))
    return removed.isNotNull() & ((left < MIN_WORDS) | (left < MIN_WORDS_LEFT * n_words))


def judge(docs: DataFrame) -> DataFrame:
    """Whether to keep each row of ``docs`` (``doc_id``, ``text``, ``source``), with the counts behind it.

    Returns ``doc_id``, the columns of :func:`text_rules`, ``words_removed`` (in
    lines that too many documents of the host share) and ``kept``: false if a
    base rule fails or if the document is depleted without those lines.

    Null, empty and blank texts fail. Rows without a source form one host with
    those whose source is empty. Repeated rows give repeated results and count
    as one document. Other columns are ignored.
    """
    rules = text_rules(docs.withColumn("text_key", F.xxhash64("text")), "doc_id", "text_key")
    losses = line_losses(docs, frequent_lines(docs)).select(
        F.col("doc_id").alias("loss_id"), F.col("text_key").alias("loss_key"), "words_removed")
    same = F.col("doc_id").eqNullSafe(F.col("loss_id")) & (F.col("text_key") == F.col("loss_key"))
    kept = ~F.col("base_failed") & ~_depleted(F.col("n_words"), F.col("words_removed"))
    return rules.join(losses, same, "left").select(
        *(c for c in rules.columns if c != "text_key"), F.coalesce("words_removed", F.lit(0)).cast("long").alias("words_removed"),
        kept.alias("kept"))


def remove_frequent_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that too many documents of their host share, and without depleted documents."""
    losses = line_losses(docs, frequent_lines(docs)).toDF("loss_id", "loss_key", "lines", "words_removed")
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    same = F.col("row.doc_id").eqNullSafe(F.col("loss_id")) & (F.xxhash64(text) == F.col("loss_key"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", _line_key(line))), "\n")
    joined = rows.join(losses, same, "left").filter(~_depleted(F.size(words(text)), F.col("words_removed")))
    changed = F.when(F.col("lines").isNull(), text).otherwise(left)
    return joined.select(*((changed if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over the whole ``documents`` table."""
    return judge(load_table(spark, data_dir, "documents"))
