"""Hand-worked cases for the semantics the jobs promise. All rows here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import keywords
from tessera.plans import geoposts, logs, numbers, posts, sightings
from tessera.plans.posts import RAW_POST_SCHEMA
from tessera.sources.files import int_range, read_by_extension, read_lines, write_csv
from tessera.sources.shapefile import short_names

H = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "f.tsv", l) for i, l in enumerate(lines)], "line_no long, file_name string, line string")


@pytest.mark.parametrize("bases,match,expected", [
    ([5], "all", [5, 10, 15, 20]), ([3, 5], "all", [15]), ([3, 5], "any", [3, 5, 6, 9, 10, 12, 15, 18, 20]),
])
def test_divisibility(spark, bases, match, expected):
    got = numbers.filter_multiples(int_range(spark, 3, 20), "n", bases, match).orderBy("n").collect()
    assert [r.n for r in got] == expected


def test_divisible_by_zero_rejected():
    from tessera.functions.numeric import divisible_by

    with pytest.raises(ValueError):
        divisible_by(F.col("n"), 0)


def test_headerless_log_counts_every_line(spark):
    df = lines_df(spark, ["a\t-\t1\tGET\t/\t200\t5", "b\t-\t2\tGET\t/\t200\t5", "c\t-\t3\tGET\t/\t404\t-"])
    assert logs.log_count_all(df).first()["count"] == 3


def test_header_in_middle_and_odd_lines(spark):
    df = lines_df(spark, [H, "a\t-\t1\tGET\t/\t200\t5", H, "", "   ", "short\tline"])
    assert logs.log_count_all(df).first()["count"] == 4
    counts = {r.response: r["count"] for r in logs.log_count_by_code(df).collect()}
    assert counts == {200: 1, None: 3}


def test_large_sum_does_not_wrap(spark):
    df = lines_df(spark, ["a\t-\t1\tGET\t/\t200\t2000000000", "b\t-\t2\tGET\t/\t200\t2000000000"])
    assert logs.log_bytes_by_code(df).first()["total_bytes"] == 4_000_000_000


def test_bad_bytes_modes(spark):
    df = lines_df(spark, ["a\t-\t1\tGET\t/\t200\t100", "b\t-\t2\tGET\t/\t200\t-"])
    assert logs.log_avg_bytes_by_code(df, "skip").first()["avg_bytes"] == 100.0
    assert logs.log_avg_bytes_by_code(df, "zero").first()["avg_bytes"] == 50.0
    only_bad = lines_df(spark, ["b\t-\t2\tGET\t/\t500\t-"])
    assert logs.log_avg_bytes_by_code(only_bad).first()["avg_bytes"] is None


def test_quote_in_url_keeps_fields(spark):
    df = lines_df(spark, ['a\t-\t1\tGET\t"/x\t302\t7 \r'])
    r = logs.parse_access_log(df).first()
    assert (r.url, r.response, r.bytes, r.valid) == ('"/x', 302, 7, True)
    assert logs.log_filter_by_code(df, "302").first()["line"].endswith("\r")


def test_avg_sorted_nulls_last(spark):
    df = lines_df(spark, ["a\t-\t1\tGET\t/\t500\t1", "a\t-\t1\tGET\t/\t2OO\t1", "a\t-\t1\tGET\t/\t200\t1"])
    assert [r.response for r in logs.log_avg_bytes_by_code(df).collect()] == [200, 500, None]


def test_per_split_counts(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ten.log")
    with open(path, "w") as f:
        f.write("".join(f"line{i:04d}\n" for i in range(10)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30")
    try:
        out = logs.count_matching_lines_per_split(read_lines(spark, path), "line")
        got = sorted((r.split_start, r.lines) for r in out.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(0, 4), (30, 3), (60, 3)]


def test_substring_anywhere(spark):
    df = lines_df(spark, ["a\t-\t1\tGET\t/x\t404\t1200", "b\t-\t1\tGET\t/x\t404\t99"])
    assert tuple(logs.count_matching_lines(df, "200").first()) == (2, 1)


def raw_posts(spark, rows):
    return spark.createDataFrame(rows, RAW_POST_SCHEMA)


def post(i, country=None, lang="en", tags=None, followers=None, statuses=None, ms="1740787942539"):
    place = None if country is None else (country, "n", "city", "full")
    user = (i, f"u{i}", followers, statuses, False)
    ents = None if tags is None else ([(t, [0, 1]) for t in tags] if tags != "null" else None,)
    if tags == "null":
        ents = (None,)
    return (i, "Sat Mar 01 00:12:22 +0000 2025", "t", lang, ms, place, user, ents, 0)


def test_null_country_ranks(spark):
    df = raw_posts(spark, [post(1), post(2), post(3, "US"), post(4, "")])
    got = [tuple(r) for r in posts.top_countries(df, 5).collect()]
    assert got == [(None, 2), ("", 1), ("US", 1)]


def test_correlation_modes(spark):
    rows = [post(1, statuses=1, followers=2), post(2, statuses=2, followers=4), post(3, statuses=3, followers=7),
            post(4, statuses=None, followers=50)]
    df = raw_posts(spark, rows)
    assert round(posts.followers_statuses_correlation(df, "skip").first()["corr"], 4) == 0.9934
    assert round(posts.followers_statuses_correlation(df, "zero").first()["corr"], 4) == -0.7152
    const = raw_posts(spark, [post(1, statuses=1, followers=1), post(2, statuses=1, followers=5)])
    assert posts.followers_statuses_correlation(const).first()["corr"] is None


def test_hashtag_counts(spark):
    df = raw_posts(spark, [post(1, tags=["a", "a"]), post(2, tags=["A"]), post(3, tags=[]), post(4, tags="null"),
                           post(5)])
    got = {r.hashtags: r.hashtag_count for r in posts.top_hashtags(df).collect()}
    assert got == {"a": 2, "A": 1}
    norm = posts.normalize_posts(df)
    assert {r.hashtags: r.hashtag_count for r in posts.top_hashtags(norm).collect()} == got


def test_normalized_structs(spark):
    df = raw_posts(spark, [post(1, ms=" 1740787942539 "), post(2, ms="n/a"), post(3, ms="")])
    rows = {r.id: r for r in posts.normalize_posts(df).collect()}
    assert rows[1].place is not None and rows[1].place.country_code is None
    assert rows[1].time is not None and rows[1].time.microsecond == 539000
    assert rows[2].time is None and rows[3].time is None


def test_keywords_split():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("Love, cats,",), ("",), (None,)], "t string")
    got = [r.k for r in df.select(keywords("t").alias("k")).collect()]
    assert got == [["love", " cats", ""], [""], None]


def test_same_zone_name_merges_by_name(spark):
    from tests.test_spatial import zones_df

    zones = zones_df(spark).withColumnRenamed("zid", "GEOID").withColumnRenamed("name", "NAME")
    geo = spark.createDataFrame([(1, "0.5", "0.5"), (2, "10.5", "10.5")], "id long, Longitude string, Latitude string")
    assert [tuple(r) for r in geoposts.count_posts_by_county(geo, zones).collect()] == [("Same", 2)]
    by_id = sorted(tuple(r) for r in geoposts.count_posts_by_county_id(geo, zones).collect())
    assert by_id == [("A", "Same", 1), ("B", "Same", 1)]


def prepared_rows(spark, rows):
    return spark.createDataFrame(rows, "ZIPCode string, COMMON_NAME string, OBSERVATION_COUNT string, "
                                       "OBSERVATION_DATE string, CATEGORY string")


def test_shares_never_error(spark):
    prep = prepared_rows(spark, [
        ("00001", "Other", "3", "2010-01-01", "species"),
        ("00002", "Rare bird", "0", "2010-01-01", "species"), ("00002", "Other", "0", "2010-01-01", "species"),
        ("00003", "Rare bird", "X", "2010-01-01", "species"),
        ("00004", "Rare bird", "2", "2010-01-01", "species"), ("00004", "Other", "6", "2010-01-01", "species"),
    ])
    zips = prep.select(F.col("ZIPCode").alias("ZCTA5CE10")).distinct().withColumn(
        "geometry", F.array(F.array(F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y")))))
    got = {r.ZIPCode: r.ratio for r in sightings.species_ratio_by_zip(prep, zips, "Rare bird").collect()}
    assert got == {"00001": None, "00002": None, "00003": None, "00004": 0.25}


def test_apostrophe_species(spark):
    prep = prepared_rows(spark, [("00001", "Anna's Hummingbird", "4", "2010-01-01", "species"),
                                 ("00001", "Other", "4", "2010-01-01", "species")])
    zips = spark.createDataFrame([("00001", [[(0.0, 0.0)]])], "ZCTA5CE10 string, geometry array<array<struct<x:double,y:double>>>")
    got = sightings.species_ratio_by_zip(prep, zips, "Anna's Hummingbird").first()
    assert got.ratio == 0.5


def test_date_bounds(spark):
    prep = prepared_rows(spark, [
        ("1", "A", "1", "1996-01-01", "species"), ("1", "A", "2", "1996-12-31", "species"),
        ("1", "A", "4", "1997-01-01", "species"), ("1", "A", "8", "2019-02-30", "species"),
        ("1", "A", "16", "03/14/1996", "species"), ("1", "B", "X", "1996-05-05", "species"),
    ])
    got = {r.COMMON_NAME: r.num_observations for r in
           sightings.species_totals_in_dates(prep, "01/01/1996", "12/31/1996").collect()}
    assert got == {"A": 3, "B": None}
    with pytest.raises(ValueError):
        sightings.species_totals_in_dates(prep, "1996-01-01", "12/31/1996")


def test_shapefile_names():
    assert short_names(["keyword_ratio", "count"])["keyword_ratio"] == "keyword_ra"
    with pytest.raises(ValueError):
        short_names(["share_of_land", "share_of_lake"])


def test_unknown_suffix(spark, tmp_dir):
    with pytest.raises(ValueError):
        read_by_extension(spark, os.path.join(tmp_dir, "posts.csv"))


def test_output_exists_fails_unless_overwrite(spark, tmp_dir):
    out = os.path.join(tmp_dir, "totals")
    df = spark.createDataFrame([("A", 1)], "COMMON_NAME string, num_observations long")
    write_csv(df, out)
    with pytest.raises(Exception):
        write_csv(df, out)
    write_csv(df, out, mode="overwrite")
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_filter_reports_counts(spark, tmp_dir):
    import json

    df = lines_df(spark, [H, "a\t-\t1\tGET\t/\t302\t5", "b\t-\t1\tGET\t/\t 302 \t5", "c\t-\t1\tGET\t/\t200\t5", "short"])
    out = os.path.join(tmp_dir, "f")
    counts = logs.run_log_filter_by_code(df, "302", out)
    assert counts == {"lines": 5, "matches": 2}
    assert json.load(open(os.path.join(out, "_COUNTS.json"))) == counts
    assert sorted(r.line for r in read_lines(spark, out).collect()) == ["a\t-\t1\tGET\t/\t302\t5", "b\t-\t1\tGET\t/\t 302 \t5"]
    with pytest.raises(Exception):
        logs.run_log_filter_by_code(df, "302", out)


@pytest.mark.parametrize("species", ["Rare bird", "Anna's Hummingbird", "x' OR '1'='1"])
def test_sql_form_binds_species(spark, species):
    prep = prepared_rows(spark, [
        ("00001", "Rare bird", "3", "2010-01-01", "species"), ("00001", "Anna's Hummingbird", "1", "2010-01-01", "species"),
        ("00002", "Other", " 4\r", "2010-01-01", "species"), ("00002", "x' OR '1'='1", "X", "2010-01-01", "species"),
    ])
    zips = spark.createDataFrame([("00001", [[(0.0, 0.0)]]), ("00002", [[(1.0, 1.0)]])],
                                 "ZCTA5CE10 string, geometry array<array<struct<x:double,y:double>>>")
    a = sorted(map(tuple, sightings.species_ratio_by_zip(prep, zips, species).collect()))
    b = sorted(map(tuple, sightings.species_ratio_by_zip_sql(prep, zips, species).collect()))
    assert a == b


def test_sessionize_splits_on_gaps_across_slices(spark):
    from tessera.operators.sessions import sessionize

    # Made-up events: key a has a gap of exactly 1800 (continues) and one of 1801 (splits), across slices.
    ev = spark.createDataFrame([("a", 0, 1), ("a", 1800, 2), ("a", 3601, None), ("a", 3602, 4), ("b", 10, 5)],
                               "k string, t long, v long")
    for shift in (0, 7, 1799):
        moved = ev.withColumn("t", F.col("t") + shift)
        sessions = sessionize(moved, ["k"], "t", 1800, {"v": F.col("v")})
        got = sorted((r.k, r.start - shift, r.end - shift, r.events, r.v) for r in sessions.collect())
        assert got == [("a", 0, 1800, 2, 3), ("a", 3601, 3602, 2, 4), ("b", 10, 10, 1, 5)]


def test_repeated_lines_across_buckets(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "access_lines.parquet"))
    want = sorted(map(tuple, logs.log_repeated_lines(lines).collect()))
    assert want
    for bucket in (1, 2, 7, 1000):
        assert sorted(map(tuple, logs.log_repeated_lines(lines, bucket_lines=bucket).collect())) == want


def test_repeated_lines_skip_gaps_and_headers(spark):
    df = spark.createDataFrame(
        [(1, "f", H), (2, "f", H), (5, "f", "x"), (9, "f", "x"), (10, "f", "x"), (3, "g", "x")],
        "line_no long, file_name string, line string")
    for bucket in (1, 4, 100):
        got = sorted(map(tuple, logs.log_repeated_lines(df, bucket_lines=bucket).collect()))
        assert got == [(9, "f", 5), (10, "f", 9)]
