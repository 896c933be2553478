"""Find credentials in texts, linking parts that only mean something together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.files import load_table

#: Kinds that are always reported, in report order: pattern, group whose length counts, least length.
#: A look-ahead for the first letter spares most places the test of every keyword.
CERTAIN = {
    "assign": (r"""(?=[PpSsTtAa])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

#: Kinds that are reported only beside a part that completes them.
WEAK = {
    "account": (r"""(?=[UuLlCcAa])(?i:user(?:_?name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]+""", 0, 8),
    "endpoint": (r"""(?=[HhWwSsFfPpMmRrAa])(?i:https?|wss?|s?ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
    "opaque": (r"(?<![A-Za-z0-9+/=])(?=[a-z+/]*[A-Z0-9])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
}

KINDS = CERTAIN | WEAK
NAMES = list(KINDS)
SECRETS = ["assign", "hex", "opaque"]
IDENTIFIERS = ["access", "account"]

#: Blank lines end a scope.
BLANK_LINE = r"\n[\x20\t\r]*\n"

REACH = 300
MASK = "[secret removed]"


def _matches(kind: int, pattern: str, group: int, least: int) -> Column:
    """All matches in ``text``, each with the length of the text between it and the one before.

    The last entry is the text after the last match, with a null length.
    """
    lengths = [
        F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), F.length).alias("counted"),
    ]
    entries = F.transform(F.arrays_zip(*lengths), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), x.gap.alias("gap"), x.size.alias("size"), (x.counted >= least).alias("holds")))
    return F.when(F.col("text").rlike(pattern), entries).otherwise(F.array().cast(
        "array<struct<kind:int,i:int,gap:int,size:int,holds:boolean>>"))


def secret_spans(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Where the texts of ``docs`` (``doc_id``, ``text``) hold credentials.

    Returns ``doc_id``, ``text_key`` (a hash of the text) and ``spans``: an array
    of ``start``, ``kind`` (its place in ``NAMES``) and ``end``, in that order, in
    code points, end exclusive. Matches of the certain kinds are always reported.
    Weak ones need a complement whose span begins or ends within ``reach`` code
    points, with no blank line between: an account name or an endpoint needs a
    secret; an opaque string needs an identifier or an endpoint.

    The parts of a text are joined by position in one sweep in either direction
    instead of pair by pair, so a text full of candidates costs no more than
    sorting them.

    There is one row for each distinct pair of id and text; a null text counts
    as empty. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = [_matches(n, *KINDS[name]) for n, name in enumerate(NAMES)]
    texts = texts.withColumn("found", F.flatten(F.array(*found)))
    breaks = F.when(F.size("found") > 0, _matches(-1, BLANK_LINE, 0, 1)).otherwise(F.array())
    entries = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode_outer(F.concat("found", breaks)).alias("x"))
    entries = entries.select("doc_id", "text_key", "x.*").repartition("doc_id", "text_key")
    entries = entries.dropDuplicates(["doc_id", "text_key", "kind", "i"])

    text = Window.partitionBy("doc_id", "text_key")
    past = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(Window.partitionBy("doc_id", "text_key", "kind").orderBy("i"))
    parts = entries.withColumn("end", past.cast("int")).withColumn("start", F.col("end") - F.col("size"))
    before = text.orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("scope", F.count_if((F.col("kind") == -1) & F.col("holds")).over(before))

    name = F.element_at(F.array(*map(F.lit, NAMES)), F.col("kind") + 1)
    named = parts.withColumn("name", F.when(F.col("holds") & (F.col("kind") >= 0), name))
    scope = Window.partitionBy("doc_id", "text_key", "scope")
    forward = scope.orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, 0)
    backward = scope.orderBy(*(F.col(c).desc() for c in ("start", "end", "kind"))).rowsBetween(Window.unboundedPreceding, 0)

    def near(names: list[str]) -> Column:
        is_one = F.col("name").isin(names)
        left = F.max(F.when(is_one, F.col("end"))).over(forward)
        right = F.min(F.when(is_one, F.col("start"))).over(backward)
        return F.coalesce(F.col("start") - left <= reach, F.lit(False)) | F.coalesce(right - F.col("end") <= reach, F.lit(False))

    linked = named.withColumns({"by_secret": near(SECRETS), "by_place": near([*IDENTIFIERS, "endpoint"])})
    reported = (F.col("name").isin(list(CERTAIN)) | F.col("name").isin("account", "endpoint") & F.col("by_secret")
                | (F.col("name") == "opaque") & F.col("by_place"))
    return linked.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.when(reported, F.struct("start", "kind", "end")))).alias("spans"))


def mask_secrets(docs: DataFrame, reach: int = REACH, mask: str = MASK) -> DataFrame:
    """``docs`` with every reported span replaced by ``mask``; all else stays as it is."""
    spans = secret_spans(docs, reach).filter(F.size("spans") > 0).select(F.col("doc_id").alias("span_id"), "text_key", "spans")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("span_id")) & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("text_key"))
    text = F.col("row.text")
    masked = F.aggregate(
        "spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            F.concat(done.text, F.when(s.start >= done.end, F.concat(
                F.substring(text, done.end + 1, s.start - done.end), F.lit(mask))).otherwise("")).alias("text"),
            F.greatest(done.end, s.end).alias("end")),
        lambda done: F.concat(done.text, F.substring(text, done.end + 1, F.length(text))))
    changed = F.when(F.col("spans").isNull(), text).otherwise(masked)
    return rows.join(spans, same, "left").select(
        *((changed if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(name, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in the whole ``documents`` table."""
    found = secret_spans(load_table(spark, data_dir, "documents"))
    certain = F.filter("spans", lambda s: s.kind < len(CERTAIN))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{name}") for n, name in enumerate(CERTAIN)]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
