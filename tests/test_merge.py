import os

from pyspark.sql import functions as F

from tessera.plans import sightings
from tessera.plans.merge import MERGED_COLUMNS, SightingsTable


def _expected(raw, zips):
    cur = sightings.current_records(raw).withColumnRenamed("last_edited_date", "LAST_EDITED_DATE")
    return sightings.prepare_sightings(cur, zips, extra=["LAST_EDITED_DATE"]).select(*MERGED_COLUMNS)


def test_order_and_reruns_do_not_matter(spark, data_root, tmp_dir):
    d = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(d, "sightings.parquet"))
    zips = spark.read.parquet(os.path.join(d, "zip_areas.parquet"))
    part = F.pmod(F.xxhash64(*raw.columns), F.lit(3))
    batches = [raw.filter(part == i) for i in range(3)]
    want = sorted(map(tuple, _expected(raw, zips).collect()))
    results = []
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        table = SightingsTable(spark, os.path.join(tmp_dir, "t" + "".join(map(str, order))), zips)
        for i in order:
            table.merge(batches[i])
        results.append(sorted(map(tuple, table.read().collect())))
    assert results[0] == want and results[1] == want


def test_older_version_never_replaces(spark, tmp_dir):
    zips = spark.createDataFrame([("00001", [[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]])],
                                 "ZCTA5CE10 string, geometry array<array<struct<x:double,y:double>>>")
    cols = ("global_unique_identifier string, last_edited_date timestamp, category string, common_name string, "
            "scientific_name string, observation_count string, x double, y double, observation_date string")
    import datetime as dt

    new = spark.createDataFrame([("id1", dt.datetime(2020, 1, 2), "species", "A", "a", "5", 9.0, 9.0, "2019-01-01")], cols)
    old = spark.createDataFrame([("id1", dt.datetime(2020, 1, 1), "species", "A", "a", "3", 1.0, 1.0, "2019-01-01")], cols)
    table = SightingsTable(spark, os.path.join(tmp_dir, "t"), zips)
    table.merge(new)
    table.merge(old)
    # The latest version lies outside every ZIP area, so the identifier is absent.
    assert table.read().count() == 0
    assert table.current().first().OBSERVATION_COUNT == "5"
