import os
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from tessera.sources.shapefile import read_shapefile, write_shapefile

RINGS = "array<array<struct<x:double,y:double>>>"


def _hand_made_set(folder):
    """One polygon (a square with a hole) and one null shape, laid out byte by byte."""
    outer = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (3.0, 1.0), (3.0, 3.0), (1.0, 3.0), (1.0, 1.0)]
    pts = outer + hole
    poly = struct.pack("<i4d", 5, 0.0, 0.0, 4.0, 4.0) + struct.pack("<ii", 2, len(pts)) + struct.pack("<2i", 0, 5)
    poly += b"".join(struct.pack("<2d", x, y) for x, y in pts)
    null = struct.pack("<i", 0)
    records, index, offset = b"", b"", 50
    for n, content in enumerate([poly, null], start=1):
        records += struct.pack(">2i", n, len(content) // 2) + content
        index += struct.pack(">2i", offset, len(content) // 2)
        offset += 4 + len(content) // 2

    def header(length_bytes):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_bytes // 2) + struct.pack("<2i", 1000, 5) + \
            struct.pack("<8d", 0.0, 0.0, 4.0, 4.0, 0, 0, 0, 0)

    shp = header(100 + len(records)) + records
    shx = header(100 + len(index)) + index
    fields = [(b"ZONE_ID", b"C", 5, 0), (b"AREA", b"N", 12, 0), (b"SHARE", b"N", 10, 4)]
    rec_len = 1 + sum(f[2] for f in fields)
    head_len = 32 + 32 * len(fields) + 1
    dbf = struct.pack("<4BIHH20x", 3, 125, 1, 1, 2, head_len, rec_len)
    for name, kind, length, dec in fields:
        dbf += name.ljust(11, b"\x00") + kind + b"\x00" * 4 + bytes([length, dec]) + b"\x00" * 14
    dbf += b"\x0D"
    dbf += b" " + b"007  " + b"123456789012".rjust(12) + b"0.2500".rjust(10)
    dbf += b" " + "é1   ".encode("latin-1")[:5] + b" " * 12 + b" " * 10
    dbf += b"\x1A"
    os.makedirs(folder, exist_ok=True)
    zpath = os.path.join(folder, "zones.zip")
    with zipfile.ZipFile(zpath, "w") as zf:
        zf.writestr("zones.shp", shp)
        zf.writestr("zones.shx", shx)
        zf.writestr("zones.dbf", dbf)
        zf.writestr("zones.cpg", "latin-1")
    return zpath


def test_reads_hand_made_bytes(spark, tmp_dir):
    path = _hand_made_set(tmp_dir)
    rows = read_shapefile(spark, path).collect()
    assert len(rows) == 2
    a, b = rows
    assert (a.ZONE_ID, a.AREA, a.SHARE) == ("007", 123456789012, 0.25)
    assert [[(p.x, p.y) for p in ring] for ring in a.geometry][1][0] == (1.0, 1.0)
    assert len(a.geometry) == 2 and len(a.geometry[0]) == 5
    assert b.geometry is None and b.AREA is None and b.ZONE_ID == "é1"


def test_counties_round_trip_independent_of_split(spark, sf001, tmp_dir):
    counties = spark.read.parquet(os.path.join(sf001, "counties.parquet"))
    out = os.path.join(tmp_dir, "counties")
    write_shapefile(counties, out, single_file=True, zipped=True)
    assert [f for f in os.listdir(out) if f.endswith(".zip")].__len__() == 1
    expected = sorted(map(tuple, counties.collect()))
    for per in (7, 100, 100000):
        back = read_shapefile(spark, out, records_per_partition=per)
        assert sorted(map(tuple, back.select(*counties.columns).collect())) == expected


def test_parallel_write_one_set_per_task(spark, sf001, tmp_dir):
    zips = spark.read.parquet(os.path.join(sf001, "zip_areas.parquet")).repartition(3)
    zips = zips.withColumn("share_of_land", F.col("ALAND10") / (F.col("ALAND10") + F.col("AWATER10")))
    out = os.path.join(tmp_dir, "zips")
    write_shapefile(zips, out)
    sets = [f for f in os.listdir(out) if f.endswith(".shp")]
    assert len(sets) == 3
    for ext in (".shx", ".dbf", ".prj", ".cpg"):
        assert all(os.path.exists(os.path.join(out, s[:-4] + ext)) for s in sets)
    back = read_shapefile(spark, out)
    assert "share_of_l" in back.columns
    a = {r.ZCTA5CE10: (r.share_of_land, r.geometry) for r in zips.collect()}
    b = {r.ZCTA5CE10: (r.share_of_l, r.geometry) for r in back.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1]
        assert a[k][0] is None and b[k][0] is None or abs(a[k][0] - b[k][0]) <= 1e-9 * abs(a[k][0])


def test_existing_output_and_collisions(spark, tmp_dir):
    df = spark.createDataFrame([("a", [[(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]])], f"id string, geometry {RINGS}")
    out = os.path.join(tmp_dir, "one")
    write_shapefile(df, out)
    with pytest.raises(FileExistsError):
        write_shapefile(df, out)
    write_shapefile(df.withColumn("id", F.lit("b")), out, mode="overwrite")
    assert [r.id for r in read_shapefile(spark, out).collect()] == ["b"]
    clash = df.withColumn("share_of_land", F.lit(1.0)).withColumn("share_of_lake", F.lit(2.0))
    with pytest.raises(ValueError):
        write_shapefile(clash, os.path.join(tmp_dir, "clash"))
