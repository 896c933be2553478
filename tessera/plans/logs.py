"""Web access-log jobs.

Input is a table of raw lines (column ``line``; ``file_name`` and ``line_no``
where a job needs them). A line starting with ``host\\tlogname`` is a header;
every other line is a record, split on tabs into
``host, logname, time, method, url, response, bytes``. Each field is trimmed;
``time`` and ``bytes`` are 64-bit integers and ``response`` an integer, null
when missing or not a whole number. Quotes mean nothing, so a stray ``"`` in a
URL never shifts the later fields.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tessera.functions.numeric import all_of, divisible_by, ratio
from tessera.functions.text import field, to_int, to_long, trim_line, trim_ws
from tessera.functions.time import epoch_day, in_calendar
from tessera.operators.relational import avg_by, count_by, count_rows, top_k_per_group
from tessera.plans.numbers import filter_multiples
from tessera.operators.sessions import sessionize
from tessera.session import fresh_path
from tessera.sources.files import load_table, write_lines, write_parquet

HEADER_PREFIX = "host\tlogname"
FIELDS = ["host", "logname", "time", "method", "url", "response", "bytes"]
SESSION_GAP_SECONDS = 1800

#: Gaps in a stretch of time. Longer stretches hold fewer requests twice, shorter ones spread a busy host further.
STRETCH_SLICES = 12


def is_header(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def drop_header(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Lines that are not headers (matched by prefix, case-sensitive, untrimmed)."""
    return lines.filter(~F.col("line").startswith(prefix))


def parse_log(lines: DataFrame) -> DataFrame:
    """Records of the non-header lines, typed; keeps every input column and adds
    the seven fields plus ``n_fields``."""
    return log_fields(drop_header(lines))


def log_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with the seven typed fields of each and ``n_fields``."""
    parts = F.split(F.col("line"), "\t", -1)
    return lines.select(
        "*",
        field(parts, 0).alias("host"),
        field(parts, 1).alias("logname"),
        to_long(field(parts, 2)).alias("time"),
        field(parts, 3).alias("method"),
        field(parts, 4).alias("url"),
        to_int(field(parts, 5)).alias("response"),
        to_long(field(parts, 6)).alias("bytes"),
        F.size(parts).alias("n_fields"),
    )


def log_count_all(lines: DataFrame) -> DataFrame:
    """Number of record lines, headers left out: ``count``."""
    return count_rows(drop_header(lines), "count")


def matches_code(line: Column, code: str) -> Column:
    """True when the tab-separated sixth field, trimmed, equals ``code``."""
    return trim_ws(F.get(F.split(line, "\t", -1), 5)) == F.lit(str(code))


def log_filter_by_code(lines: DataFrame, code: str) -> DataFrame:
    """Lines whose response field equals ``code``, unchanged: ``line``."""
    return lines.filter(~is_header(F.col("line")) & matches_code(F.col("line"), code)).select("line")


def run_log_filter_by_code(lines: DataFrame, code: str, out: str, mode: str = "errorifexists") -> dict:
    """Write the matching lines to ``out`` as text and report both counts.

    The two counts are gathered by an ``Observation`` during the single write,
    so the input is scanned once. They are returned and also stored as
    ``<out>/_COUNTS.json`` (file readers skip names starting with ``_``).
    """
    import json

    import pyarrow.fs as pafs

    obs = Observation("log_filter")
    is_match = ~is_header(F.col("line")) & matches_code(F.col("line"), code)
    observed = lines.select("line", is_match.alias("_m")).observe(
        obs, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_m")).alias("matches")
    )
    write_lines(observed.filter("_m").select("line"), out, mode=mode)
    counts = {"lines": int(obs.get["lines"]), "matches": int(obs.get["matches"])}
    fs, base = pafs.FileSystem.from_uri(out) if "://" in out else (pafs.LocalFileSystem(), os.path.abspath(out))
    with fs.open_output_stream(f"{base}/_COUNTS.json") as f:
        f.write(json.dumps(counts).encode("utf-8"))
    return counts


def log_count_by_code(lines: DataFrame) -> DataFrame:
    """Records per response code, null a group of its own: ``response, count``."""
    return count_by(parse_log(lines), "response", "count")


def log_bytes_by_code(lines: DataFrame) -> DataFrame:
    """Bytes per response code, summed as bigint: ``response, total_bytes``."""
    return parse_log(lines).groupBy("response").agg(F.sum("bytes").alias("total_bytes"))


def log_bytes_for_code(lines: DataFrame, code: int) -> DataFrame:
    """Bytes of the records with one response code: ``response, total_bytes`` (no row if none)."""
    rec = parse_log(lines).filter(F.col("response") == F.lit(int(code)))
    return rec.groupBy("response").agg(F.sum("bytes").alias("total_bytes"))


def log_time_filter_count(lines: DataFrame, lo: int, hi: int) -> DataFrame:
    """Records whose epoch-second time is in ``[lo, hi]``: ``count``."""
    rec = parse_log(lines).filter(F.col("time").between(F.lit(lo), F.lit(hi)))
    return count_rows(rec, "count")


def log_avg_bytes_by_code(lines: DataFrame, invalid: str = "skip") -> DataFrame:
    """Mean bytes per response code, ordered by code, null last: ``response, avg_bytes``."""
    out = avg_by(parse_log(lines), "response", "bytes", invalid=invalid, name="avg_bytes")
    return out.orderBy(F.col("response").asc_nulls_last())


def log_mean_bytes_bad_as_zero(lines: DataFrame) -> DataFrame:
    """Per response code, the mean size with unusable sizes as 0 beside the mean without them:
    ``response, requests, bad_sizes, avg_zero, avg_valid``."""
    size = F.col("bytes")
    return parse_log(lines).groupBy("response").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(size.isNull()).alias("bad_sizes"),
        F.avg(F.coalesce(size, F.lit(0))).alias("avg_zero"), F.avg(size).alias("avg_valid"))


def log_filter_multiples(lines: DataFrame, bases: tuple[int, ...] = (3, 5), match: str = "any") -> DataFrame:
    """Records whose size is a multiple of any, or of all, of ``bases``: ``line_no, response, bytes, all_bases``."""
    records = parse_log(lines).filter(F.col("bytes").isNotNull())
    every = all_of(*(divisible_by("bytes", b) for b in bases))
    return filter_multiples(records, "bytes", list(bases), match).select("line_no", "response", "bytes", every.alias("all_bases"))


def count_matching_lines(lines: DataFrame, needle: str) -> DataFrame:
    """All lines and those containing ``needle`` anywhere after trimming: ``lines, matches``."""
    hit = trim_line(F.col("line")).contains(F.lit(needle))
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(hit).alias("matches"))


def count_matching_lines_per_split(lines_with_meta: DataFrame, needle: str) -> DataFrame:
    """Lines and matches per file split: ``file_path, split_start, split_length, lines, matches``.

    ``lines_with_meta`` comes from a file source (``read_lines``); the split of
    each line is the byte range the scan task read it from, taken from the
    hidden ``_metadata`` column.
    """
    hit = trim_line(F.col("line")).contains(F.lit(needle))
    m = lines_with_meta.select(
        "line",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
    )
    return m.groupBy("file_path", "split_start", "split_length").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(hit).alias("matches")
    )


PARSED_COLUMNS = ["line_no", "file_name", "host", "logname", "time", "method", "url", "response", "bytes", "valid"]


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed records of all non-header lines with a ``valid`` flag.

    ``valid`` needs seven fields and a non-null time and response. Fields past
    the seventh are ignored.
    """
    p = parse_log(lines)
    valid = (F.col("n_fields") >= 7) & F.col("time").isNotNull() & F.col("response").isNotNull()
    return p.withColumn("valid", valid)


def run_parse_access_log(lines: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write valid records as a Parquet table and invalid lines, raw text kept, to a quarantine folder.

    One scan and one write: rows are stored under ``out`` partitioned by
    ``status``, so ``<out>/status=valid`` is the table of records and
    ``<out>/status=quarantine`` holds the lines that did not parse. Returns
    both paths.
    """
    parsed = parse_access_log(lines)
    status = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    raw = F.when(~F.col("valid"), F.col("line"))
    write_parquet(parsed.select(*PARSED_COLUMNS, raw.alias("line"), status.alias("status")), out,
                  mode=mode, partition_by=["status"])
    return {"valid": f"{out}/status=valid", "quarantine": f"{out}/status=quarantine"}


def log_hourly_traffic(lines: DataFrame) -> DataFrame:
    """Requests and bytes per UTC hour and response: ``hour, response, requests, total_bytes``."""
    rec = parse_log(lines).filter(in_calendar("time").isNotNull())
    hour = F.timestamp_seconds(F.col("time") - F.pmod(F.col("time"), F.lit(3600)))
    return rec.groupBy(hour.alias("hour"), "response").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")
    )


def log_top_hosts(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with most requests, ties by host: ``host, requests, total_bytes``."""
    rec = parse_log(lines).filter(F.col("host") != "")
    agg = rec.groupBy("host").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    return agg.orderBy(F.desc("requests"), F.asc("host")).limit(k)


def log_top_missing_urls(lines: DataFrame, k: int = 20, code: int = 404) -> DataFrame:
    """The k URLs most often answered with ``code``: ``url, misses, hosts``."""
    rec = parse_log(lines).filter((F.col("response") == code) & F.col("url").isNotNull())
    agg = rec.groupBy("url").agg(F.count(F.lit(1)).alias("misses"), F.count_distinct("host").alias("hosts"))
    return agg.orderBy(F.desc("misses"), F.asc("url")).limit(k)


def log_error_rate_by_day(lines: DataFrame) -> DataFrame:
    """Share of 4xx and 5xx records per UTC day: ``day, requests, errors, error_rate``."""
    rec = parse_log(lines).filter(in_calendar("time").isNotNull())
    is_err = F.col("response").between(400, 599)
    out = rec.groupBy(epoch_day(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_err).alias("errors")
    )
    return out.withColumn("error_rate", ratio(F.col("errors"), F.col("requests")))


def status_class(response: Column) -> Column:
    return (
        F.when(response.between(200, 299), "2xx")
        .when(response.between(300, 399), "3xx")
        .when(response.between(400, 499), "4xx")
        .when(response.between(500, 599), "5xx")
        .otherwise("other")
    )


def log_status_class_summary(lines: DataFrame) -> DataFrame:
    """Requests, bytes and share per status class: ``status_class, requests, total_bytes, share``."""
    rec = parse_log(lines)
    out = rec.groupBy(status_class(F.col("response")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")
    )
    # At most five rows, so the grand total is a window over the whole small result.
    return out.withColumn("share", ratio(F.col("requests"), F.sum("requests").over(Window.partitionBy())))


def _day_host_records(lines: DataFrame) -> DataFrame:
    rec = parse_log(lines).filter(in_calendar("time").isNotNull() & (F.col("host") != ""))
    return rec.select(epoch_day(F.col("time")).alias("day"), "host")


def log_daily_unique_hosts(lines: DataFrame) -> DataFrame:
    """Exact distinct hosts per UTC day: ``day, hosts, requests``."""
    return _day_host_records(lines).groupBy("day").agg(
        F.count_distinct("host").alias("hosts"), F.count(F.lit(1)).alias("requests")
    )


def approx_daily_unique_hosts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct hosts per UTC day by HyperLogLog++ (fixed memory per day): ``day, hosts_estimate, requests``."""
    return _day_host_records(lines).groupBy("day").agg(
        F.approx_count_distinct("host", rsd).alias("hosts_estimate"), F.count(F.lit(1)).alias("requests")
    )


def approx_bytes_percentiles_by_code(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of bytes per response: ``response, n, p50, p95, p99``.

    A quantile sketch per group; rank error is about ``1 / accuracy``.
    """
    rec = parse_log(lines).filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    out = rec.groupBy("response").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "response", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def log_sessions(lines: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits per host, split where a host is idle for more than ``gap`` seconds:
    ``host, start, end, requests, total_bytes``.

    A busy host (a proxy may send a third of all requests) is never gathered in
    one task: ``sessionize`` sums up slices of time before the shuffle and then
    stitches them per host.
    """
    rec = parse_log(lines).filter(F.col("time").isNotNull() & (F.col("host") != ""))
    s = sessionize(rec, ["host"], "time", gap, {"total_bytes": F.col("bytes")})
    return s.select("host", "start", "end", F.col("events").alias("requests"), "total_bytes")


def log_daily_server_totals(lines: DataFrame) -> DataFrame:
    """Per log file: ``file_name, lines, headers, records, malformed, total_bytes``."""
    parts = F.split(F.col("line"), "\t", -1)
    header = is_header(F.col("line"))
    bad = (F.size(parts) < 7) | to_long(field(parts, 2)).isNull() | to_int(field(parts, 5)).isNull()
    out = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(header).alias("headers"),
        F.count_if(~header & bad).alias("malformed"),
        F.sum(F.when(~header, to_long(field(parts, 6)))).alias("total_bytes"),
    )
    return out.select("file_name", "lines", "headers", (F.col("lines") - F.col("headers")).alias("records"),
                      "malformed", "total_bytes")


def log_repeated_lines(lines: DataFrame, bucket_lines: int = 1 << 20) -> DataFrame:
    """Lines equal to the line before them in the same file: ``line_no, file_name, previous_line_no``.

    Files are cut into line-number buckets so that one huge file is compared in
    many tasks; the first line of a bucket is compared with the last line of the
    file's previous non-empty bucket, taken from the same windowed rows (one
    row per bucket), so the lines are read and shuffled once.
    """
    b = F.floor(F.col("line_no") / bucket_lines)
    x = lines.select("line_no", "file_name", "line", b.alias("_b"))
    w = Window.partitionBy("file_name", "_b").orderBy("line_no")
    x = x.select(
        "*",
        F.lag("line_no").over(w).alias("_prev_no"),
        F.lag("line").over(w).alias("_prev_line"),
        F.lead("line_no").over(w).isNull().alias("_is_last"),
    )
    last = x.filter("_is_last").select("file_name", "_b", F.struct("line_no", "line").alias("_last"))
    wb = Window.partitionBy("file_name").orderBy("_b")
    carry = last.select(F.col("file_name").alias("_f"), F.col("_b").alias("_cb"), F.lag("_last").over(wb).alias("_carry"))
    # A null-safe condition keeps Spark from adding a filter to one side only,
    # so both sides share the windowed rows.
    cond = x["file_name"].eqNullSafe(carry["_f"]) & x["_b"].eqNullSafe(carry["_cb"])
    x = x.join(carry, cond, "left")
    prev_no = F.coalesce(F.col("_prev_no"), F.col("_carry.line_no"))
    prev_line = F.when(F.col("_prev_no").isNotNull(), F.col("_prev_line")).otherwise(F.col("_carry.line"))
    rep = x.filter(~is_header(F.col("line")) & prev_no.isNotNull() & (F.col("line") == prev_line))
    return rep.select("line_no", "file_name", prev_no.alias("previous_line_no"))


def log_top_hosts_by_day(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest hosts of each UTC day: ``day, rank, host, requests, share``.

    ``share`` is the host's part of all requests of that day that name a host.
    Ties go to the smaller host. Per-day totals come from their own aggregate,
    so ranking needs only the partial per-group limit.
    """
    rec = _day_host_records(lines)
    per = rec.groupBy("day", "host").agg(F.count(F.lit(1)).alias("requests"))
    totals = per.groupBy("day").agg(F.sum("requests").alias("_total"))
    ranked = top_k_per_group(per, "day", "host", "requests", k)
    return ranked.join(totals, "day").select(
        "day", F.col("rank").cast("int").alias("rank"), "host", "requests",
        ratio(F.col("requests"), F.col("_total")).alias("share"),
    )


def log_page_transitions(lines: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Which page visitors open next: ``from_url, to_url, steps, hosts, share``.

    A step leads from one request of a host to its next one, at most ``gap``
    seconds later and for another URL. ``share`` is the step's part of all steps
    from ``from_url``.

    Neighbours are found within stretches of time, so that a proxy with a third of
    all requests is spread over many tasks. A request that may end a step from the
    stretch before its own is in both.
    """
    rec = parse_log(lines).filter((F.col("host") != "") & F.col("time").isNotNull() & (F.col("url") != ""))
    # No slice is shorter than ``gap``, so a step leads into the same slice or the next.
    slice_no = F.expr(f"time div {gap}")
    own, before = F.floor(slice_no / STRETCH_SLICES), F.floor((slice_no - 1) / STRETCH_SLICES)
    rec = rec.select("host", "time", "line_no", "url", F.explode(F.sequence(before, own)).alias("stretch"))
    order = Window.partitionBy("host", "stretch").orderBy("time", "line_no", "url")
    steps = rec.withColumns({"next_time": F.lead("time").over(order), "to_url": F.lead("url").over(order)}).filter(
        (own == F.col("stretch")) & (F.try_subtract("next_time", "time") <= gap) & (F.col("url") != F.col("to_url")))
    per_host = steps.groupBy(F.col("url").alias("from_url"), "to_url", "host").agg(F.count(F.lit(1)).alias("steps"))
    pairs = per_host.groupBy("from_url", "to_url").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("hosts"))
    totals = per_host.groupBy("from_url").agg(F.sum("steps").alias("_total"))
    return pairs.join(totals, "from_url").select(
        "from_url", "to_url", "steps", "hosts", ratio(F.col("steps"), F.col("_total")).alias("share"))


def log_bytes_by_code_day(lines: DataFrame) -> DataFrame:
    """Per UTC day and response: ``day, response, requests, total_bytes, avg_bytes``."""
    rec = parse_log(lines).filter(in_calendar("time").isNotNull())
    return rec.groupBy(epoch_day(F.col("time")).alias("day"), "response").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"), F.avg("bytes").alias("avg_bytes")
    )


# ---------------------------------------------------------------------------
# Runners over a folder of tables. Each returns a DataFrame; jobs that store
# results write them first and return what they stored.

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "access_lines")


def run_count_by_code(spark, data_dir):
    return log_count_by_code(_lines(spark, data_dir))


def run_avg_bytes_by_code(spark, data_dir):
    return log_avg_bytes_by_code(_lines(spark, data_dir))


def run_time_filter_count(spark, data_dir, lo: int = 1741392000, hi: int = 1741996799):
    return log_time_filter_count(_lines(spark, data_dir), lo, hi)


def run_count_matching_lines(spark, data_dir, needle: str = "200"):
    return count_matching_lines(_lines(spark, data_dir), needle)


def run_filter_by_code(spark, data_dir, code: str = "302", out: str | None = None):
    out = out or fresh_path(spark, "log-filter")
    run_log_filter_by_code(_lines(spark, data_dir), code, out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def _read_code_totals(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.option("lineSep", "\n").text(path).select(
        to_int(F.get(parts, 0)).alias("response"), to_long(F.get(parts, 1)).alias("total_bytes")
    )


def run_bytes_by_code(spark, data_dir, out: str | None = None):
    """Write ``response<TAB>total_bytes`` lines (a null code as an empty field) and read them back."""
    out = out or fresh_path(spark, "log-bytes")
    write_lines(log_bytes_by_code(_lines(spark, data_dir)), out)
    return _read_code_totals(spark, out)


def run_bytes_for_code(spark, data_dir, code: int = 200, filtered_out: str | None = None, total_out: str | None = None):
    """The chained run: write the matching lines unchanged, then total the bytes of that text folder."""
    filtered_out = filtered_out or fresh_path(spark, "log-code-lines")
    total_out = total_out or fresh_path(spark, "log-code-total")
    lines = _lines(spark, data_dir)
    rec = parse_log(lines).filter(F.col("response") == F.lit(int(code)))
    write_lines(rec.select("line"), filtered_out)
    stored = spark.read.option("lineSep", "\n").text(filtered_out).withColumnRenamed("value", "line")
    write_lines(log_bytes_for_code(stored, code), total_out)
    return _read_code_totals(spark, total_out)


def run_parse(spark, data_dir, out: str | None = None):
    """Store valid records and the quarantine, and read both back as one set of rows."""
    out = out or fresh_path(spark, "log-parsed")
    run_parse_access_log(_lines(spark, data_dir), out)
    return spark.read.parquet(out).select(*PARSED_COLUMNS)


def run_hourly_traffic(spark, data_dir):
    return log_hourly_traffic(_lines(spark, data_dir))


def run_top_hosts(spark, data_dir):
    return log_top_hosts(_lines(spark, data_dir))


def run_top_missing_urls(spark, data_dir):
    return log_top_missing_urls(_lines(spark, data_dir))


def run_error_rate_by_day(spark, data_dir):
    return log_error_rate_by_day(_lines(spark, data_dir))


def run_status_class_summary(spark, data_dir):
    return log_status_class_summary(_lines(spark, data_dir))


def run_daily_unique_hosts(spark, data_dir):
    return log_daily_unique_hosts(_lines(spark, data_dir))


def run_approx_daily_unique_hosts(spark, data_dir):
    return approx_daily_unique_hosts(_lines(spark, data_dir))


def run_approx_bytes_percentiles(spark, data_dir):
    return approx_bytes_percentiles_by_code(_lines(spark, data_dir))


def run_top_hosts_by_day(spark, data_dir):
    return log_top_hosts_by_day(_lines(spark, data_dir))


def run_page_transitions(spark, data_dir):
    return log_page_transitions(_lines(spark, data_dir))


def run_sessions(spark, data_dir):
    return log_sessions(_lines(spark, data_dir))


def run_daily_server_totals(spark, data_dir):
    return log_daily_server_totals(_lines(spark, data_dir))


def run_repeated_lines(spark, data_dir):
    return log_repeated_lines(_lines(spark, data_dir))


def run_bytes_by_code_day(spark, data_dir, out: str | None = None):
    """Store the per-day table partitioned by day and read it back."""
    out = out or fresh_path(spark, "log-bytes-day")
    write_parquet(log_bytes_by_code_day(_lines(spark, data_dir)).repartition("day"), out, partition_by=["day"])
    stored = spark.read.parquet(out)
    return stored.select(F.col("day").cast("date").alias("day"), "response", "requests", "total_bytes", "avg_bytes")


def run_mean_bytes_bad_as_zero(spark, data_dir):
    return log_mean_bytes_bad_as_zero(_lines(spark, data_dir))


def run_filter_multiples(spark, data_dir):
    return log_filter_multiples(_lines(spark, data_dir))


def run_count_all_from_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """``log_count_all`` over log files read as lines."""
    from tessera.sources.files import read_lines

    return log_count_all(read_lines(spark, log_dir))


def run_matching_lines_per_split(spark: SparkSession, log_dir: str, needle: str = "200") -> DataFrame:
    from tessera.sources.files import read_lines

    return count_matching_lines_per_split(read_lines(spark, log_dir), needle)




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a table ``access_lines``, stating what each job returns.

_LOG_RECORDS_SQL = r"""
WITH src AS (
  SELECT line_no, file_name, line, string_split(line, chr(9)) AS p
  FROM access_lines WHERE NOT starts_with(line, 'host' || chr(9) || 'logname')
), fld AS (
  SELECT line_no, file_name, line, len(p) AS n_fields,
    regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS host,
    regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS logname,
    regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS time_s,
    regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS method,
    regexp_replace(p[5], '^\s+|\s+$', '', 'g') AS url,
    regexp_replace(p[6], '^\s+|\s+$', '', 'g') AS response_s,
    regexp_replace(p[7], '^\s+|\s+$', '', 'g') AS bytes_s
  FROM src
), rec AS (
  SELECT line_no, file_name, line, n_fields, host, logname, method, url,
    CASE WHEN regexp_full_match(time_s, '[+-]?[0-9]+') THEN TRY_CAST(time_s AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(response_s, '[+-]?[0-9]+') THEN TRY_CAST(response_s AS INTEGER) END AS response,
    CASE WHEN regexp_full_match(bytes_s, '[+-]?[0-9]+') THEN TRY_CAST(bytes_s AS BIGINT) END AS bytes
  FROM fld
)
"""
_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"

LOG_COUNT_ALL_SQL = """
SELECT count(*) AS count FROM access_lines WHERE NOT starts_with(line, 'host' || chr(9) || 'logname')
"""

LOG_FILTER_BY_CODE_SQL = r"""
SELECT line FROM access_lines
WHERE NOT starts_with(line, 'host' || chr(9) || 'logname')
  AND regexp_replace(string_split(line, chr(9))[6], '^\s+|\s+$', '', 'g') = '302'
"""

LOG_COUNT_BY_CODE_SQL = _LOG_RECORDS_SQL + "SELECT response, count(*) AS count FROM rec GROUP BY response"

LOG_BYTES_BY_CODE_SQL = _LOG_RECORDS_SQL + \
    "SELECT response, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM rec GROUP BY response"

LOG_BYTES_FOR_CODE_SQL = _LOG_RECORDS_SQL + \
    "SELECT response, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM rec WHERE response = 200 GROUP BY response"

LOG_TIME_FILTER_COUNT_SQL = _LOG_RECORDS_SQL + \
    "SELECT count(*) AS count FROM rec WHERE ts BETWEEN 1741392000 AND 1741996799"

LOG_AVG_BYTES_BY_CODE_SQL = _LOG_RECORDS_SQL + \
    "SELECT response, avg(bytes) AS avg_bytes FROM rec GROUP BY response ORDER BY response NULLS LAST"

COUNT_MATCHING_LINES_SQL = """
SELECT count(*) AS lines, count(*) FILTER (WHERE contains(line, '200')) AS matches FROM access_lines
"""

PARSE_ACCESS_LOG_SQL = _LOG_RECORDS_SQL + """
SELECT line_no, file_name, host, logname, ts AS "time", method, url, response, bytes,
       (n_fields >= 7 AND ts IS NOT NULL AND response IS NOT NULL) AS valid
FROM rec
"""

LOG_HOURLY_TRAFFIC_SQL = _LOG_RECORDS_SQL + """
SELECT epoch_ms((ts - ts % 3600) * 1000) AS hour, response, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM rec WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LOG_TOP_HOSTS_SQL = _LOG_RECORDS_SQL + """
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM rec WHERE host <> '' GROUP BY host ORDER BY requests DESC, host LIMIT 10
"""

LOG_TOP_MISSING_URLS_SQL = _LOG_RECORDS_SQL + """
SELECT url, count(*) AS misses, count(DISTINCT host) AS hosts
FROM rec WHERE response = 404 AND url IS NOT NULL GROUP BY url ORDER BY misses DESC, url LIMIT 20
"""

LOG_ERROR_RATE_BY_DAY_SQL = _LOG_RECORDS_SQL + f"""
SELECT {_DAY_SQL} AS day, count(*) AS requests,
       count(*) FILTER (WHERE response BETWEEN 400 AND 599) AS errors,
       (count(*) FILTER (WHERE response BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM rec WHERE ts IS NOT NULL GROUP BY 1
"""

LOG_STATUS_CLASS_SUMMARY_SQL = _LOG_RECORDS_SQL + """
, cls AS (
  SELECT CASE WHEN response BETWEEN 200 AND 299 THEN '2xx' WHEN response BETWEEN 300 AND 399 THEN '3xx'
              WHEN response BETWEEN 400 AND 499 THEN '4xx' WHEN response BETWEEN 500 AND 599 THEN '5xx'
              ELSE 'other' END AS status_class, bytes FROM rec
)
SELECT status_class, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       count(*) / (SELECT count(*) FROM cls) AS share
FROM cls GROUP BY status_class
"""

LOG_DAILY_UNIQUE_HOSTS_SQL = _LOG_RECORDS_SQL + f"""
SELECT {_DAY_SQL} AS day, count(DISTINCT host) AS hosts, count(*) AS requests
FROM rec WHERE ts IS NOT NULL AND host <> '' GROUP BY 1
"""

LOG_SESSIONS_SQL = _LOG_RECORDS_SQL + """
, r AS (SELECT host, ts, bytes FROM rec WHERE ts IS NOT NULL AND host <> ''),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > 1800 THEN 1 ELSE 0 END AS new_s
  FROM r
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY host ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT host, min(ts) AS start, max(ts) AS "end", count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM s GROUP BY host, sid
"""

LOG_PAGE_TRANSITIONS_SQL = _LOG_RECORDS_SQL + """
, r AS (
  SELECT host, url, ts, lead(url) OVER w AS to_url, lead(ts) OVER w AS next_ts
  FROM rec WHERE ts IS NOT NULL AND host <> '' AND url <> '' WINDOW w AS (PARTITION BY host ORDER BY ts, line_no)
), per AS (
  SELECT url AS from_url, to_url, count(*) AS steps, count(DISTINCT host) AS hosts
  FROM r WHERE next_ts - ts <= 1800 AND to_url <> url GROUP BY 1, 2
)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_url) AS share FROM per
"""

HOST_ALERTS_SQL = _LOG_RECORDS_SQL + """
SELECT host, make_timestamp((ts - (ts % 3600 + 3600) % 3600) * 1000000) AS hour, count(*) AS requests
FROM rec WHERE host <> '' AND ts BETWEEN -62135596800 AND 253402300799 GROUP BY 1, 2 HAVING count(*) >= 5
"""

LOG_DAILY_SERVER_TOTALS_SQL = r"""
WITH x AS (
  SELECT file_name, line, starts_with(line, 'host' || chr(9) || 'logname') AS hdr, string_split(line, chr(9)) AS p
  FROM access_lines
), y AS (
  SELECT file_name, hdr, len(p) AS n,
    regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS t, regexp_replace(p[6], '^\s+|\s+$', '', 'g') AS r,
    regexp_replace(p[7], '^\s+|\s+$', '', 'g') AS b
  FROM x
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE hdr) AS headers,
       count(*) FILTER (WHERE NOT hdr) AS records,
       count(*) FILTER (WHERE NOT hdr AND (n < 7
            OR NOT coalesce(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL, false)
            OR NOT coalesce(regexp_full_match(r, '[+-]?[0-9]+') AND TRY_CAST(r AS INTEGER) IS NOT NULL, false))) AS malformed,
       CAST(sum(CASE WHEN NOT hdr AND regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END) AS BIGINT)
         AS total_bytes
FROM y GROUP BY file_name
"""

LOG_REPEATED_LINES_SQL = """
WITH x AS (
  SELECT line_no, file_name, line,
         lag(line_no) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_no,
         lag(line) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_line
  FROM access_lines
)
SELECT line_no, file_name, prev_no AS previous_line_no FROM x
WHERE prev_no IS NOT NULL AND line = prev_line AND NOT starts_with(line, 'host' || chr(9) || 'logname')
"""

LOG_BYTES_BY_CODE_DAY_SQL = _LOG_RECORDS_SQL + f"""
SELECT {_DAY_SQL} AS day, response, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       avg(bytes) AS avg_bytes
FROM rec WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LOG_TOP_HOSTS_BY_DAY_SQL = _LOG_RECORDS_SQL + f"""
, r AS (SELECT {_DAY_SQL} AS day, host FROM rec WHERE ts IS NOT NULL AND host <> ''),
per AS (SELECT day, host, count(*) AS requests FROM r GROUP BY 1, 2),
tot AS (SELECT day, count(*) AS t FROM r GROUP BY 1),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, host) AS rk FROM per)
SELECT k.day, CAST(rk AS INTEGER) AS rank, host, requests, requests / t AS share
FROM k JOIN tot ON k.day = tot.day WHERE rk <= 5
"""
