"""Cases that once went wrong: exact text, absurd times, wide zones, Shapefile modes; and small jobs worked by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.spatial import default_cell_sizes, zone_matches
from tessera.plans import geoposts, logs, posts, sightings
from tessera.sources.files import read_csv, read_tsv, write_csv
from tessera.sources.shapefile import read_shapefile, write_shapefile


def square(x, y, w, h=1.0):
    x, y = float(x), float(y)
    return [[(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]]


ZONES = "name string, geometry array<array<struct<x: double, y: double>>>"


def test_csv_keeps_text_exact(spark, tmp_dir):
    rows = [("  padded  ",), ('say "hi", you',), ("tab\tin",), ("",), (None,)]
    write_csv(spark.createDataFrame(rows, "a string"), tmp_dir + "/c")
    assert {r.a for r in read_csv(spark, tmp_dir + "/c").collect()} >= {"  padded  ", 'say "hi", you', "tab\tin"}
    spark.createDataFrame([('a\n"say ""hi""\tyou"',)], "v string").write.text(tmp_dir + "/t")
    assert read_tsv(spark, tmp_dir + "/t", quote='"').first().a == 'say "hi"\tyou'


def test_absurd_times_are_left_out(spark):
    """The records are made up for the test."""
    lines = spark.createDataFrame([(i, "f", f"h\t-\t{t}\tGET\t/u\t200\t10") for i, t in enumerate(["1741392000", "174139200000000000"])],
                                  "line_no long, file_name string, line string")
    for job in (logs.log_hourly_traffic, logs.log_error_rate_by_day, logs.log_daily_unique_hosts, logs.log_bytes_by_code_day,
                logs.approx_daily_unique_hosts, logs.log_top_hosts_by_day):
        assert job(lines).count() == 1
    raw = spark.createDataFrame([(1, "99999999999999999")], "id long, timestamp_ms string")
    assert raw.select(posts.millis_to_timestamp("timestamp_ms")).first()[0] is None


def test_only_decimal_numbers_are_coordinates(spark):
    from tessera.functions.geometry import coordinate

    texts = ["2f", "1.5d", "0x1p3", "NaN", "", " -1.5e1 ", ".5", "Infinity"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r.v for r in df.orderBy("i").select(coordinate("t").alias("v")).collect()] == [None] * 5 + [-15.0, 0.5, float("inf")]


def test_wide_zones_leave_the_cells_of_others(spark):
    zones = [(f"z{i}", square(i, 0, 1)) for i in range(8)]
    small = spark.createDataFrame(zones, ZONES)
    both = spark.createDataFrame([*zones, ("wide", square(-180, 0, 360, 2.0))], ZONES)
    assert default_cell_sizes(both)[0] == default_cell_sizes(small)[0] and len(default_cell_sizes(both)) == 2
    points = spark.createDataFrame([(0.5, 0.5), (2.0, 0.5), (100.0, 1.5), (100.0, 5.0), (float("inf"), 0.0)], "x double, y double")
    found = zone_matches(points, both)
    assert "RoundRobin" not in found._jdf.queryExecution().toString()
    assert {r.x + r.y: {m.name for m in r._matches} for r in found.collect()} == {
        1.0: {"z0", "wide"}, 2.5: {"z1", "z2", "wide"}, 101.5: {"wide"}, 105.0: set(), float("inf"): set()}


def test_shapefile_modes(spark, tmp_dir):
    path = os.path.join(tmp_dir, "zones")
    a, b = (spark.createDataFrame([(n, square(0, 0, 1))], ZONES) for n in "ab")
    write_shapefile(a.limit(0), path)
    assert read_shapefile(spark, path).columns == ["name", "geometry"] and read_shapefile(spark, path).count() == 0
    write_shapefile(a, path, mode="append")
    write_shapefile(b, path, mode="append")
    assert {r.name for r in read_shapefile(spark, path).collect()} == {"a", "b"}
    write_shapefile(b, path, mode="overwrite")
    assert [r.name for r in read_shapefile(spark, path).collect()] == ["b"]
    with pytest.raises(ValueError):
        write_shapefile(b, path, mode="replace")


def test_sizes_by_hand(spark):
    """The records are made up for the test."""
    sizes = [(200, "15"), (200, "-"), (200, "9"), (304, "-"), (500, "7")]
    lines = spark.createDataFrame([(i, "f", f"h\t-\t1\tGET\t/\t{c}\t{s}") for i, (c, s) in enumerate(sizes)],
                                  "line_no long, file_name string, line string")
    assert sorted(map(tuple, logs.log_mean_bytes_bad_as_zero(lines).collect())) == [
        (200, 3, 1, 8.0, 12.0), (304, 1, 1, 0.0, None), (500, 1, 0, 7.0, 7.0)]
    assert sorted(map(tuple, logs.log_filter_multiples(lines).collect())) == [(0, 200, 15, True), (2, 200, 9, False)]
    with pytest.raises(ValueError):
        logs.log_filter_multiples(lines, (0, 3))


def test_sighting_jobs_by_hand(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [("o1", day[0], "Wren", "2", "2023-05-01", "s1"), ("o1", day[1], "Wren", "X", "2023-05-01", "s1"),
            ("o1", day[1], "Wren", "X", "2023-05-01", "s1"), ("o2", day[2], "Belcourt's Dove", "3", "2022-05-09", "s2"),
            ("o3", day[2], "Wren", "1", "2022-02-30", "s3"), ("o4", day[2], "Wren", "1", "2022-05-09", "s2")]
    raw = spark.createDataFrame(rows, "global_unique_identifier string, last_edited_date timestamp, common_name string, "
                                      "observation_count string, observation_date string, sampling_event_identifier string")
    assert sorted(map(tuple, sightings.species_share_by_year(raw).collect())) == [(2022, 4, 3, 0.75), (2023, 2, None, None)]
    assert sorted(map(tuple, sightings.sighting_corrections(raw).collect())) == [("o1", day[1], day[0], ["observation_count"], "2", "X")]
    current = raw.filter("NOT (global_unique_identifier = 'o1' AND observation_count = '2')")
    assert sorted(map(tuple, sightings.species_reporting_rate(current).collect())) == [
        ("Belcourt's Dove", 5, 1, 2, 0.5), ("Wren", 5, 2, 2, 1.0)]


def test_signature_keywords_by_hand(spark):
    rows = [("c1", ["surf", "surf", "sun"])] * 6 + [("c2", ["sun", ""])] * 6
    found = geoposts.county_signature_keywords(spark.createDataFrame(rows, "CountyID string, keywords array<string>"))
    assert sorted(map(tuple, found.collect())) == [("c1", 1, "surf", 6, 1.0, 2.0), ("c1", 2, "sun", 6, 0.5, 1.0), ("c2", 1, "sun", 6, 0.5, 1.0)]


def test_trends_by_hand(spark):
    tag = lambda *t: F.struct(F.array(*(F.struct(F.lit(x).alias("text")) for x in t)).alias("hashtags"))
    ms = lambda day: str((dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc).timestamp()) * 1000).split(".")[0]
    rows = spark.createDataFrame([(1, ms(1)), (1, ms(1)), (2, ms(8)), (3, ms(8)), (4, None)], "id long, timestamp_ms string")
    raw = rows.withColumn("entities", F.when(F.col("id") == 1, tag("a", "a")).otherwise(tag("a", "b")))
    found = [(r.day.day, r.rank, r.hashtag, r.recent, r.before, r.gain) for r in posts.trending_hashtags(raw).collect()]
    assert sorted(found) == [(1, 1, "a", 1, 0, 1), (8, 1, "b", 2, 0, 2), (8, 2, "a", 2, 1, 1)]


def test_latest_edit_of_odd_records(spark):
    """Copies count once, a missing date is older than any other, and without any date only the id stays."""
    day = dt.datetime(2025, 3, 1)
    rows = [("a", day, "Owl", 1), ("a", day + dt.timedelta(1), None, 2), ("a", day + dt.timedelta(1), None, 2), ("a", None, "Kite", 3),
            ("b", None, "Owl", 4), (None, day, "Owl", 5), (None, day + dt.timedelta(1), "Kite", None)]
    raw = spark.createDataFrame(rows, "global_unique_identifier string, last_edited_date timestamp, common_name string, n int")
    assert sightings.current_records(raw).columns == raw.columns
    assert sorted(map(tuple, sightings.current_records(raw).collect()), key=str) == sorted(
        [("a", day + dt.timedelta(1), None, 2), ("b", None, None, None), (None, day + dt.timedelta(1), "Kite", None)], key=str)
    assert sightings.current_records(raw.limit(0)).count() == 0
