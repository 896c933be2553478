"""Jobs on how visitors use a site: how many are there at once, which pages matter, and when traffic is unusual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import epoch_day, in_calendar
from tessera.operators.ranking import importance
from tessera.operators.sessions import sessionize
from tessera.plans.logs import _DAY_SQL, _LOG_RECORDS_SQL, LOG_PAGE_TRANSITIONS_SQL, SESSION_GAP_SECONDS, log_page_transitions, parse_log
from tessera.session import fresh_path
from tessera.sources.files import load_table, read_appended

HOUR = 3600

#: Base-2 logarithm of the buckets of a sketch of hosts; the usual error is below 1 %.
SKETCH_BITS = 14

HOST_SKETCHES = "day date, hosts binary"


def _hour_of(seconds: str) -> Column:
    return F.col(seconds) - F.pmod(F.col(seconds), F.lit(HOUR))


def log_peak_visitors(lines: DataFrame, stay: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The most hosts on the site in one second of each hour: ``hour, peak, peak_time``.

    A host is on the site from each request until ``stay`` seconds after it,
    both included. ``peak_time`` is the earliest second with that many hosts.
    Hours in which no host is on the site are left out.

    Stays begin and end at single seconds, which are summed up first, so a
    second with very many requests is one row. Their running sum is taken within each
    hour, and added to that over the hours before it.
    """
    records = parse_log(lines).filter((F.col("host") != "") & in_calendar("time").isNotNull())
    stays = sessionize(records, ["host"], "time", stay)
    turns = stays.select(F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("end") + stay + 1).alias("second"), F.lit(-1).alias("change")))))
    turns = turns.groupBy("second").agg(F.sum("change").alias("change")).withColumn("hour", _hour_of("second"))
    # One row per hour with a change: bounded by the time span of the log.
    in_order = Window.partitionBy().orderBy("hour")
    hours = turns.groupBy("hour").agg(F.sum("change").alias("change"))
    hours = hours.withColumns({"after": F.sum("change").over(in_order), "next": F.lead("hour").over(in_order)})
    # The number at the start of an hour also holds for the hours without any change that follow.
    later = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour")), F.sequence(F.col("hour") + HOUR, "next", F.lit(HOUR)))
    starts = hours.select(F.explode(later).alias("hour"), F.col("after").alias("present"))
    points = turns.select("hour", "second", "change").unionByName(starts.select("hour", F.col("hour").alias("second"), F.col("present").alias("change")))
    points = points.groupBy("hour", "second").agg(F.sum("change").alias("change"))
    present = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    most = points.withColumn("present", present).groupBy("hour").agg(F.max(F.struct("present", -F.col("second"))).alias("most"))
    return most.filter("most.present > 0").select(
        F.timestamp_seconds("hour").alias("hour"), F.col("most.present").alias("peak"), F.timestamp_seconds(-F.col("most.col2")).alias("peak_time"))


def log_page_importance(lines: DataFrame) -> DataFrame:
    """Pages ranked by how visitors move between them: ``url, importance``; the values add up to 1.

    A visitor follows the steps of :func:`log_page_transitions`, each as often as its share,
    and now and then starts anew at any page.
    """
    steps = log_page_transitions(lines).select(F.col("from_url").alias("src"), F.col("to_url").alias("dst"), F.col("share").alias("weight"))
    return importance(steps).withColumnRenamed("node", "url")


def log_unusual_hours(lines: DataFrame, times: float = 5.0) -> DataFrame:
    """Hours whose number of requests is far from what is usual: ``hour, requests, usual, spread``.

    ``usual`` is the median over all hours of the same weekday and time of day,
    and ``spread`` the median distance from it. An hour is reported if it lies more than ``times``
    spreads away. Every hour of a day with requests counts, also without any.
    """
    requests = parse_log(lines).filter(in_calendar("time").isNotNull()).groupBy(_hour_of("time").alias("at")).agg(F.count(F.lit(1)).alias("requests"))
    days = requests.select((F.col("at") - F.pmod("at", F.lit(24 * HOUR))).alias("day")).distinct()
    hours = days.select(F.explode(F.sequence(F.col("day"), F.col("day") + 23 * HOUR, F.lit(HOUR))).alias("at"))
    hours = hours.join(requests, "at", "left").fillna(0, ["requests"]).withColumn("of_week", F.pmod("at", F.lit(7 * 24 * HOUR)))
    # Medians are taken over one value per week, however many requests there are.
    usual = hours.groupBy("of_week").agg(F.median("requests").alias("usual"))
    hours = hours.join(usual, "of_week").withColumn("distance", F.abs(F.col("requests") - F.col("usual")))
    spread = hours.groupBy("of_week").agg(F.median("distance").alias("spread"))
    return hours.join(spread, "of_week").filter(F.col("distance") > times * F.col("spread")).select(
        F.timestamp_seconds("at").alias("hour"), "requests", "usual", "spread")


def store_daily_hosts(lines: DataFrame, path: str) -> None:
    """Append a sketch of the hosts of each day to the table at ``path``; later lines of a day may follow in another call."""
    records = parse_log(lines).filter((F.col("host") != "") & in_calendar("time").isNotNull())
    sketches = records.groupBy(epoch_day(F.col("time")).alias("day")).agg(F.hll_sketch_agg("host", F.lit(SKETCH_BITS)).alias("hosts"))
    sketches.write.mode("append").parquet(path)


def hosts_in_past_days(spark: SparkSession, path: str, ranges: dict[str, int]) -> DataFrame:
    """About how many distinct hosts came up to each stored day: ``day`` and a column for each of ``ranges``.

    ``ranges`` maps names to numbers of days, the day itself included. Answers
    come from the sketches that :func:`store_daily_hosts` keeps; no log line is read.
    """
    stored = read_appended(spark, path, HOST_SKETCHES)
    until = stored.select(F.explode(F.sequence(F.lit(0), F.lit(max(ranges.values()) - 1))).alias("ago"), "day", "hosts")
    until = until.withColumn("day", F.date_add("day", F.col("ago")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("hosts")))).alias(name) for name, days in ranges.items()]
    return until.groupBy("day").agg(*counts, F.min("ago").alias("ago")).filter("ago = 0").drop("ago")


# ---------------------------------------------------------------------------

def run_peak_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_peak_visitors(load_table(spark, data_dir, "access_lines"))


def run_page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_page_importance(load_table(spark, data_dir, "access_lines"))


def run_unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_unusual_hours(load_table(spark, data_dir, "access_lines"))


def run_hosts_by_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts of the past week and the past four weeks of each day, from stored sketches."""
    path = fresh_path(spark, "daily-hosts")
    store_daily_hosts(load_table(spark, data_dir, "access_lines"), path)
    return hosts_in_past_days(spark, path, {"hosts_7_days": 7, "hosts_28_days": 28})


PEAK_VISITORS_SQL = _LOG_RECORDS_SQL + """
, seen AS (SELECT DISTINCT host, ts FROM rec WHERE host <> '' AND ts BETWEEN -62135596800 AND 253402300799
), present AS (
  SELECT DISTINCT host, unnest(range(ts, least(ts + 1800, coalesce(lead(ts) OVER (PARTITION BY host ORDER BY ts) - 1, ts + 1800)) + 1)) AS s FROM seen
), counts AS (SELECT s, count(*) AS n FROM present GROUP BY s
), ranked AS (SELECT s, n, row_number() OVER (PARTITION BY s - (s % 3600 + 3600) % 3600 ORDER BY n DESC, s) AS place FROM counts)
SELECT make_timestamp((s - (s % 3600 + 3600) % 3600) * 1000000) AS hour, n AS peak, make_timestamp(s * 1000000) AS peak_time FROM ranked WHERE place = 1
"""

UNUSUAL_HOURS_SQL = _LOG_RECORDS_SQL + f"""
, r AS (SELECT ts - (ts % 3600 + 3600) % 3600 AS h, {_DAY_SQL} AS day FROM rec WHERE ts BETWEEN -62135596800 AND 253402300799
), hours AS (SELECT DISTINCT unnest(range(0, 24)) * 3600 + h - (h % 86400 + 86400) % 86400 AS h FROM r
), n AS (SELECT hours.h, count(r.h) AS requests, (hours.h % 604800 + 604800) % 604800 AS w FROM hours LEFT JOIN r USING (h) GROUP BY ALL
), u AS (SELECT *, median(requests) OVER (PARTITION BY w) AS usual FROM n
), s AS (SELECT *, median(abs(requests - usual)) OVER (PARTITION BY w) AS spread FROM u)
SELECT make_timestamp(h * 1000000) AS hour, requests, usual, spread FROM s WHERE abs(requests - usual) > 5 * spread
"""

#: Exact numbers, of which the job returns estimates.
HOSTS_BY_DAY_RANGE_SQL = _LOG_RECORDS_SQL + f"""
, r AS (SELECT DISTINCT host, {_DAY_SQL} AS day FROM rec WHERE host <> '' AND ts BETWEEN -62135596800 AND 253402300799)
SELECT d.day, count(DISTINCT r.host) FILTER (r.day > d.day - 7) AS hosts_7_days, count(DISTINCT r.host) AS hosts_28_days
FROM (SELECT DISTINCT day FROM r) d JOIN r ON r.day BETWEEN d.day - 27 AND d.day GROUP BY d.day
"""

#: 200 rounds from equal values leave an error far below what is compared.
PAGE_IMPORTANCE_SQL = f"""
WITH RECURSIVE steps AS ({LOG_PAGE_TRANSITIONS_SQL}
), pages AS (SELECT from_url AS url FROM steps UNION SELECT to_url FROM steps
), size AS (SELECT count(*) AS n FROM pages
), ends AS (SELECT url, url NOT IN (SELECT from_url FROM steps) AS is_end FROM pages
), ranks AS (
  SELECT 0 AS round, url, 1 / n AS importance FROM pages, size
  UNION ALL
  SELECT any_value(round) + 1, url, 0.15 / any_value(n) + 0.85 * (sum(part) + max(ended) / any_value(n)) FROM (
    SELECT r.round, s.to_url AS url, r.importance * s.share AS part, 0 AS ended, n FROM ranks r JOIN steps s ON r.url = s.from_url, size
    UNION ALL SELECT t.round, p.url, 0, t.ended, n
    FROM pages p, size, (SELECT any_value(round) AS round, sum(CASE WHEN is_end THEN importance ELSE 0 END) AS ended FROM ranks JOIN ends USING (url)) t
    WHERE t.round IS NOT NULL)
  WHERE round < 200 GROUP BY url)
SELECT url, importance FROM ranks WHERE round = 200
"""
