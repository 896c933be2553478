import os

from pyspark.sql import functions as F

from tessera import streaming
from tessera.plans import logs, posts


def _write_log_files(lines, folder, n_files):
    os.makedirs(folder, exist_ok=True)
    for i in range(n_files):
        with open(os.path.join(folder, f"access-{i:02d}.tsv"), "w", newline="") as f:
            f.write("".join(l + "\n" for l in lines[i::n_files]))


def _sample_lines(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "access_lines.parquet")).orderBy("line_no").collect()
    return [r.line for r in rows]


def test_counts_survive_a_stop(spark, sf001, tmp_dir):
    lines = _sample_lines(spark, sf001)
    src = os.path.join(tmp_dir, "in")
    _write_log_files(lines, src, 5)
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    streaming.stream_log_counts_by_code(spark, src, ckpt, out, max_files=1, once=False, stop_after_batches=2)
    streaming.stream_log_counts_by_code(spark, src, ckpt, out, max_files=1)
    got = {r.response: r["count"] for r in streaming.latest_state(spark, out, ["response"]).collect()}
    lines_df = spark.createDataFrame([(l,) for l in lines], "line string")
    want = {r.response: r["count"] for r in logs.log_count_by_code(lines_df).collect()}
    assert got == want


def test_filter_copies_each_line_once(spark, sf001, tmp_dir):
    lines = _sample_lines(spark, sf001)
    src = os.path.join(tmp_dir, "in")
    _write_log_files(lines, src, 4)
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    streaming.stream_log_filter_by_code(spark, src, ckpt, out, "302", max_files=1, once=False, stop_after_batches=1)
    streaming.stream_log_filter_by_code(spark, src, ckpt, out, "302", max_files=1)
    got = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    lines_df = spark.createDataFrame([(l,) for l in lines], "line string")
    assert got == sorted(r.line for r in logs.log_filter_by_code(lines_df, "302").collect())


def test_late_posts_count_in_their_window(spark, sf001, tmp_dir):
    raw = spark.read.parquet(os.path.join(sf001, "raw_posts.parquet"))
    src = os.path.join(tmp_dir, "posts")
    # Newest posts first, so almost every later file holds posts older than those already seen.
    ordered = raw.withColumn("_b", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(
        F.desc("timestamp_ms"))))
    for b in range(1, 5):
        ordered.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(src, f"b{b}"))
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    flat = os.path.join(tmp_dir, "flat")
    os.makedirs(flat)
    for b in range(1, 5):
        part = [f for f in os.listdir(os.path.join(src, f"b{b}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, f"b{b}", part), os.path.join(flat, f"{b:02d}.parquet"))
    streaming.stream_hashtag_window_counts(spark, flat, ckpt, out, max_files=1)
    got = {(r.window_start, r.hashtag): r.occurrences
           for r in streaming.latest_state(spark, out, ["window_start", "hashtag"]).collect()}
    occ = posts.hashtag_occurrences(raw).select(
        F.timestamp_millis(posts.time_ms_of(raw)).alias("t"), "hashtag").filter("t IS NOT NULL")
    want = {(r.w, r.hashtag): r.n for r in occ.groupBy(F.date_trunc("hour", "t").alias("w"), "hashtag")
            .agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_geotag_stream_matches_batch_after_restart(spark, data_root, tmp_dir):
    d = os.path.join(data_root, "sf0.001")
    geo = spark.read.parquet(os.path.join(d, "geo_posts.parquet"))
    counties = spark.read.parquet(os.path.join(d, "counties.parquet"))
    src = os.path.join(tmp_dir, "tsv")
    (geo.repartition(3).write.option("sep", "\t").option("header", True).option("nullValue", "\\N")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(src))
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    streaming.stream_geotag_posts(spark, src, counties, ckpt, out, max_files=1, once=False, stop_after_batches=1)
    streaming.stream_geotag_posts(spark, src, counties, ckpt, out, max_files=1)
    from tessera.plans import geoposts

    def key(rows):
        return sorted(repr((r.CountyID, r.keywords, r.Timestamp)) for r in rows)

    assert key(spark.read.parquet(out).collect()) == key(geoposts.geotag_posts(geo, counties).collect())


def test_prepare_stream_matches_batch_after_restart(spark, data_root, tmp_dir):
    from tessera.plans import sightings

    d = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(d, "sightings.parquet"))
    zips = spark.read.parquet(os.path.join(d, "zip_areas.parquet"))
    src = os.path.join(tmp_dir, "csv")
    (raw.toDF(*sightings.EXPORT_COLUMNS).repartition(3).write.option("header", True).option("escape", '"')
     .option("nullValue", "\\N").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(src))
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    streaming.stream_prepare_sightings(spark, src, zips, ckpt, out, max_files=1, escaped=True, once=False,
                                       stop_after_batches=1)
    streaming.stream_prepare_sightings(spark, src, zips, ckpt, out, max_files=1, escaped=True)
    got = sorted(map(repr, spark.read.parquet(out).collect()))
    assert got == sorted(map(repr, sightings.prepare_sightings(raw, zips).collect()))


def test_window_counts_with_watermark_in_time_order(spark, data_root, tmp_dir):
    d = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(d, "raw_posts.parquet"))
    src = os.path.join(tmp_dir, "posts")
    # Files in time order; rows inside a file are at most a few days apart, within the watermark.
    day = F.floor(posts.time_ms_of(raw) / 86_400_000 / 7)
    (raw.withColumn("_w", F.coalesce(day, F.lit(0))).repartition(1, "_w").write.partitionBy("_w").parquet(src))
    flat = os.path.join(tmp_dir, "flat")
    os.makedirs(flat)
    for i, part in enumerate(sorted(p for p in os.listdir(src) if p.startswith("_w="))):
        folder = os.path.join(src, part)
        for j, f in enumerate(sorted(x for x in os.listdir(folder) if x.endswith(".parquet"))):
            os.link(os.path.join(folder, f), os.path.join(flat, f"{i:03d}-{j}.parquet"))
    a_out, b_out = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    streaming.stream_hashtag_window_counts(spark, flat, os.path.join(tmp_dir, "ca"), a_out, max_files=1)
    streaming.stream_hashtag_window_counts(spark, flat, os.path.join(tmp_dir, "cb"), b_out, max_files=1,
                                           watermark="30 days")
    keys = ["window_start", "hashtag"]
    a = sorted(map(tuple, streaming.latest_state(spark, a_out, keys).collect()))
    b = sorted(map(tuple, streaming.latest_state(spark, b_out, keys).collect()))
    assert a == b and a


def test_alerts_count_late_lines_after_a_stop(spark, tmp_dir):
    """The hosts and lines are made up for the test."""
    def line(host, time):
        return f"{host}\t-\t{time}\tGET\t/\t200\t1"

    lines = ["host\tlogname\ttime\tmethod\turl\tresponse\tbytes"]
    lines += [line("busy", t) for t in (7200, 7300, 7400, 10799, 10800, 7200)] + [line("calm", t) for t in (0, 1, 2, 3600)]
    lines += [line("", 0)] * 5 + [line("busy", "-")] * 5 + [line("busy", 10**17)] * 5
    src = os.path.join(tmp_dir, "in")
    _write_log_files(lines, src, 4)
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    streaming.stream_host_alerts(spark, src, ckpt, out, max_files=1, once=False, stop_after_batches=2)
    streaming.stream_host_alerts(spark, src, ckpt, out, max_files=1)
    found = streaming.latest_state(spark, out, ["host", "hour"]).select("host", F.unix_timestamp("hour"), "requests")
    assert [tuple(r) for r in found.collect()] == [("busy", 7200, 5)]
