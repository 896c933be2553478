"""Round trips of each source and sink, each in a fresh folder. Rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans.geoposts import read_geo_posts
from tessera.sources.files import (
    ESCAPED,
    read_csv,
    read_json,
    read_lines,
    read_points,
    read_tsv,
    safe_column_names,
    unescape_texts,
    write_csv,
    write_json,
    write_lines,
    write_parquet,
)

ROWS = [(1, "a\"b", "x, y"), (2, "", None), (3, "  padded  ", "ü")]


def test_lines_keep_carriage_returns(spark, tmp_dir):
    df = spark.createDataFrame([("one\r",), ("two",), ("",)], "line string")
    out = os.path.join(tmp_dir, "lines")
    write_lines(df, out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == sorted(["one\r", "two", ""])


def test_tab_joined_lines_with_null(spark, tmp_dir):
    df = spark.createDataFrame([(None, 5), (200, None)], "response int, total long")
    out = os.path.join(tmp_dir, "kv")
    write_lines(df, out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == sorted(["\t5", "200\t"])


def test_json_round_trip(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, "id long, a string, b string")
    out = os.path.join(tmp_dir, "j")
    write_json(df, out)
    back = read_json(spark, out, "id long, a string, b string")
    assert sorted(map(tuple, back.collect())) == sorted(ROWS)


def test_parquet_partitioned(spark, tmp_dir):
    df = spark.createDataFrame([(1, "2025-03-01"), (2, "2025-03-02")], "n long, day string").withColumn(
        "day", F.to_date("day"))
    out = os.path.join(tmp_dir, "p")
    write_parquet(df, out, partition_by=["day"])
    assert {"day=2025-03-01", "day=2025-03-02"} <= set(os.listdir(out))
    assert sorted((r.n, str(r.day)) for r in spark.read.parquet(out).collect()) == [(1, "2025-03-01"), (2, "2025-03-02")]


def test_csv_round_trip_single_file(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, "id long, a string, b string")
    out = os.path.join(tmp_dir, "c")
    write_csv(df, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    back = read_csv(spark, out, schema="id long, a string, b string")
    got = {r.id: (r.a, r.b) for r in back.collect()}
    assert got[1] == ('a"b', "x, y") and got[3][1] == "ü"


def test_tsv_without_quoting_keeps_fields(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t.tsv")
    with open(path, "w") as f:
        f.write('host\turl\tcode\nh1\t"/x\t200\nh2\t/y"\t404\n')
    rows = read_tsv(spark, path).collect()
    assert [(r.url, r.code) for r in rows] == [('"/x', "200"), ('/y"', "404")]


def test_geo_tsv_null_and_empty(spark, tmp_dir):
    path = os.path.join(tmp_dir, "g.tsv")
    with open(path, "w") as f:
        f.write("id\tTimestamp\tText\tLongitude\tLatitude\n")
        f.write('1\t2025-03-01 00:00:00\t""\t1.5\t2\n2\t\\N\t\\N\tNaN\t\n3\tx\t" Love, cats,"\tabc\t1\n')
    got = {r.id: (r.Timestamp, r.Text, r.Longitude, r.Latitude) for r in read_geo_posts(spark, path).collect()}
    assert got[1] == ("2025-03-01 00:00:00", "", "1.5", "2")
    assert got[2][:2] == (None, None)
    assert got[3][1] == " Love, cats,"


def test_points_from_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "pts.tsv")
    with open(path, "w") as f:
        f.write("name\tlon\tlat\na\t-117.5\t33.25\nb\tn/a\t1\n")
    got = {r.name: r.point for r in read_points(spark, path, "lon", "lat").collect()}
    assert (got["a"].x, got["a"].y) == (-117.5, 33.25) and got["b"] is None


def test_safe_names_reject_collisions():
    assert safe_column_names(["COMMON NAME", "x"]) == {"COMMON NAME": "COMMON_NAME", "x": "x"}
    with pytest.raises(ValueError):
        safe_column_names(["COMMON NAME", "COMMON_NAME"])


ANY_TEXTS = ["", None, " ", "\n", "a\nb\r\nc\rd", "\\N", "\\", "\\n", "\\\\n\\", 'say "hi", you', "tab\tin", '"', "\u2028é😀", "a\\\nb", ",", "#x"]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_any_text_comes_back_from_delimited_files(spark, tmp_dir, sep):
    rows = [(i, text, other) for i, (text, other) in enumerate(zip(ANY_TEXTS, reversed(ANY_TEXTS)))] + [(None, None, None), (None, " ", " ")]
    schema = "id long, a string, `b c` string"
    write_csv(spark.createDataFrame(rows, schema).select("a", "id", "b c"), tmp_dir + "/x", single_file=False, sep=sep, escaped=True)
    read = read_csv if sep == "," else read_tsv
    assert sorted(((r.id, r.a, r["b c"]) for r in read(spark, tmp_dir + "/x", schema="a string, id long, `b c` string", escaped=True).collect()), key=str) == sorted(rows, key=str)
    lines = spark.read.option("lineSep", "\n").text(tmp_dir + "/x").count()
    assert lines == len(rows) + len([f for f in os.listdir(tmp_dir + "/x") if f.endswith(".csv")])
    streamed = unescape_texts(spark.readStream.schema("a string, id long, `b c` string").options(sep=sep, **ESCAPED).csv(tmp_dir + "/x"))
    streamed.writeStream.format("parquet").option("path", tmp_dir + "/y").option("checkpointLocation", tmp_dir + "/z").trigger(availableNow=True).start().awaitTermination()
    assert sorted(((r.id, r.a, r["b c"]) for r in spark.read.parquet(tmp_dir + "/y").collect()), key=str) == sorted(rows, key=str)
