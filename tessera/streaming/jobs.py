"""Streaming jobs; see the package docstring for the delivery guarantees."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.functions.time import in_calendar, millis_to_timestamp
from tessera.plans.geoposts import GEO_POST_SCHEMA, geotag_posts, has_keyword
from tessera.plans.logs import log_filter_by_code, parse_log
from tessera.plans.posts import RAW_POST_SCHEMA
from tessera.plans.sightings import EXPORT_SCHEMA, prepare_sightings
from tessera.sources.files import ESCAPED, LINE_SEP, unescape_texts

BATCH_COLUMN = "_batch"


def _reader(spark: SparkSession, max_files: int | None):
    r = spark.readStream
    if max_files:
        r = r.option("maxFilesPerTrigger", int(max_files))
    return r


def run_until_caught_up(writer: DataStreamWriter, once: bool = True, stop_after_batches: int | None = None) -> StreamingQuery:
    """Start a query. With ``once`` it processes everything present and stops
    (``availableNow``); ``stop_after_batches`` stops it early, as a crash would."""
    if once and stop_after_batches is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    q = writer.trigger(processingTime="0 seconds").start()
    if stop_after_batches is not None:
        import time

        while True:
            progress = q.recentProgress
            done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
            if done >= stop_after_batches or not q.isActive:
                break
            time.sleep(0.2)
        q.stop()
    return q


def _state_sink(out: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(out, f"{BATCH_COLUMN}={batch_id}")
        batch.write.mode("overwrite").parquet(target)

    return write


def latest_state(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    stored = spark.read.parquet(out)
    values = [c for c in stored.columns if c not in keys and c != BATCH_COLUMN]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _lines(spark: SparkSession, log_dir: str, max_files: int | None) -> DataFrame:
    return (
        _reader(spark, max_files).format("text").option("lineSep", LINE_SEP).option("recursiveFileLookup", "true")
        .load(log_dir).withColumnRenamed("value", "line")
    )


def stream_log_counts_by_code(spark: SparkSession, log_dir: str, checkpoint: str, out: str,
                              max_files: int | None = None, **run) -> StreamingQuery:
    """Running records per response code over log files as they land in ``log_dir``."""
    counts = parse_log(_lines(spark, log_dir, max_files)).groupBy("response").agg(F.count(F.lit(1)).alias("count"))
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_state_sink(out, ["response"]))
    return run_until_caught_up(w, **run)


def stream_host_alerts(spark: SparkSession, log_dir: str, checkpoint: str, out: str, limit: int = 5,
                       max_files: int | None = None, **run) -> StreamingQuery:
    """Hosts with ``limit`` or more requests within an hour, reported in the batch in which they reach it.

    Stores ``host, hour, requests``, renewed whenever more requests of a
    reported hour arrive. Hours stay open, so late lines count in their own.
    """
    rec = parse_log(_lines(spark, log_dir, max_files)).filter((F.col("host") != "") & in_calendar("time").isNotNull())
    hour = F.timestamp_seconds(F.col("time") - F.pmod(F.col("time"), F.lit(3600)))
    busy = rec.groupBy("host", hour.alias("hour")).agg(F.count(F.lit(1)).alias("requests")).filter(F.col("requests") >= limit)
    w = busy.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_state_sink(out, ["host", "hour"]))
    return run_until_caught_up(w, **run)


def stream_log_filter_by_code(spark: SparkSession, log_dir: str, checkpoint: str, out: str, code: str = "302",
                              max_files: int | None = None, **run) -> StreamingQuery:
    """Copy the lines with response ``code``, unchanged, into the text folder ``out``."""
    lines = log_filter_by_code(_lines(spark, log_dir, max_files), code)
    w = lines.writeStream.format("text").outputMode("append").option("path", out) \
        .option("checkpointLocation", checkpoint)
    return run_until_caught_up(w, **run)


def stream_hashtag_window_counts(spark: SparkSession, posts_dir: str, checkpoint: str, out: str,
                                 fmt: str = "parquet", watermark: str | None = None,
                                 max_files: int | None = None, **run) -> StreamingQuery:
    """Hashtag occurrences per one-hour event-time window.

    Without ``watermark`` every window stays open, so a post counts in its own
    window however late it comes; the state is one counter per (hour, hashtag),
    the size of the result. A watermark such as ``"3 days"`` bounds the state
    when lateness is known to be bounded.
    """
    posts = _reader(spark, max_files).schema(RAW_POST_SCHEMA).format(fmt).load(posts_dir)
    occ = posts.select(millis_to_timestamp("timestamp_ms").alias("event_time"),
                       F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
    occ = occ.filter(F.col("event_time").isNotNull())
    if watermark:
        occ = occ.withWatermark("event_time", watermark)
    counts = occ.groupBy(F.window("event_time", "1 hour").alias("w"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences")
    ).select(F.col("w.start").alias("window_start"), "hashtag", "occurrences")
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_state_sink(out, ["window_start", "hashtag"]))
    return run_until_caught_up(w, **run)


def _geo_stream(spark: SparkSession, tsv_dir: str, max_files: int | None) -> DataFrame:
    return unescape_texts(_reader(spark, max_files).schema(GEO_POST_SCHEMA).options(sep="\t", **ESCAPED).csv(tsv_dir))


def stream_geotag_posts(spark: SparkSession, tsv_dir: str, counties: DataFrame, checkpoint: str, out: str,
                        max_files: int | None = None, **run) -> StreamingQuery:
    """County-tagged keyword rows appended to the Parquet folder ``out`` as TSV files land."""
    conv = geotag_posts(_geo_stream(spark, tsv_dir, max_files), counties)
    w = conv.writeStream.format("parquet").outputMode("append").option("path", out) \
        .option("checkpointLocation", checkpoint)
    return run_until_caught_up(w, **run)


def stream_keyword_counts_by_county(spark: SparkSession, tsv_dir: str, counties: DataFrame, checkpoint: str,
                                    out: str, keyword: str = "concert", max_files: int | None = None,
                                    **run) -> StreamingQuery:
    """Running per-county counts of posts whose keywords include ``keyword``."""
    conv = geotag_posts(_geo_stream(spark, tsv_dir, max_files), counties)
    counts = conv.filter(has_keyword(keyword)).groupBy("CountyID").agg(F.count(F.lit(1)).alias("count"))
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_state_sink(out, ["CountyID"]))
    return run_until_caught_up(w, **run)


def stream_prepare_sightings(spark: SparkSession, csv_dir: str, zips: DataFrame, checkpoint: str, out: str,
                             max_files: int | None = None, escaped: bool = False,
                             **run) -> StreamingQuery:
    """Prepared sightings appended to the Parquet folder ``out`` as export files land."""
    reader = _reader(spark, max_files).schema(EXPORT_SCHEMA).option("header", True).option("escape", '"')
    raw = unescape_texts(reader.options(**ESCAPED).csv(csv_dir)) if escaped else reader.csv(csv_dir)
    w = prepare_sightings(raw, zips).writeStream.format("parquet").outputMode("append").option("path", out) \
        .option("checkpointLocation", checkpoint)
    return run_until_caught_up(w, **run)
