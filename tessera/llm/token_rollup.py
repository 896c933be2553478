"""Token totals that follow inserts, deletes and revisions of documents batch by batch."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import cache

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary files split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GROUPS = ["source", "lang", "tokenizer"]
LEDGER = "doc_id string, revision long, source string, lang string, tokenizer string, tokens long, present boolean"
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch string, tokenizer string, attempt string"


@cache
def _encoding(folder: str, tokenizer: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, f"{tokenizer}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(tokenizer, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(text: Column, tokenizer: str, folder: str | None = None) -> Column:
    """Tokens of each whole text; 0 for null.

    ``folder`` holds the vocabulary on every executor and defaults to the
    environment variable ``TOKENIZER_DIR`` there.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(folder or os.environ["TOKENIZER_DIR"], tokenizer)
        for batch in batches:
            yield pd.Series([len(encoding.encode_ordinary(t or "")) for t in batch], dtype="int64")

    return count(text)


class TokenRollup:
    """Documents and tokens by source, language and tokenizer, kept below ``path``.

    Each batch adds two small tables: the new state of the documents it changes,
    and signed differences per group. Totals are the sum of the differences, so
    no batch reads the texts of another. A batch counts once its commit exists;
    committing it again changes nothing, and what a broken attempt left behind is
    never read. Batches must be committed one after the other.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: str, folder: str | None = None) -> None:
        self.spark, self.path, self.tokenizer, self.folder = spark, path, tokenizer, folder

    def _attempts(self) -> dict[tuple[str, str], str]:
        try:
            found = self.spark.read.schema(COMMITS).json(f"{self.path}/commits/*").groupBy("batch", "tokenizer").agg(F.min("attempt").alias("attempt"))
            return {(r.batch, r.tokenizer): r.attempt for r in found.collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self.path}/{table}/{attempt}" for attempt in self._attempts().values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply ``changes`` once; False if a batch of that name was committed before with the same tokenizer.

        ``changes`` has ``doc_id``, ``revision``, ``deleted``, ``source``, ``lang``
        and ``text``, or ``tokens`` instead of the text where :func:`token_count`
        has run before, so that texts need not pass through a join. A document's highest
        revision holds, in whatever order the revisions arrive; of several changes with the same revision, the one with
        most tokens, and a deletion only if there is no other. Rows without a
        ``doc_id`` are left out.
        """
        if (batch, self.tokenizer) in self._attempts():
            return False
        attempt = uuid.uuid4().hex
        deleted = F.coalesce("deleted", F.lit(False))
        if "tokens" in changes.columns:
            tokens = F.when(~deleted, F.coalesce("tokens", F.lit(0))).otherwise(0).cast("long")
        else:
            tokens = token_count(F.when(~deleted, F.col("text")), self.tokenizer, self.folder)
        counted = changes.filter("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("string").alias("doc_id"), F.col("revision").cast("long").alias("revision"), "source", "lang",
            F.lit(self.tokenizer).alias("tokenizer"), tokens.alias("tokens"), (~deleted).alias("present"))
        before = self._read("ledger", LEDGER).filter(F.col("tokenizer") == self.tokenizer)
        state = F.struct("revision", "present", "tokens", "source", "lang")
        both = counted.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
        latest = both.groupBy("doc_id").agg(
            F.max(F.when(F.col("new"), state)).alias("new"), F.max(F.when(~F.col("new"), state)).alias("old"))
        changed = latest.filter(F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") > F.col("old"))))
        changed.select("doc_id", "new.revision", "new.source", "new.lang", F.lit(self.tokenizer).alias("tokenizer"), "new.tokens",
                       "new.present", F.col("old")).write.parquet(f"{self.path}/ledger/{attempt}")
        stored = self.spark.read.parquet(f"{self.path}/ledger/{attempt}")
        signed = stored.filter("present").select(*GROUPS, F.lit(1).alias("sign"), "tokens").union(
            stored.filter("old.present").select("old.source", "old.lang", "tokenizer", F.lit(-1), "old.tokens"))
        signed.groupBy(*GROUPS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")).write.parquet(
            f"{self.path}/deltas/{attempt}")
        self.spark.createDataFrame([(batch, self.tokenizer, attempt)], COMMITS).coalesce(1).write.json(f"{self.path}/commits/{attempt}")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` of all groups that have documents."""
        return self._read("deltas", DELTAS).groupBy(*GROUPS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents > 0")
