import os

from tessera.operators.spatial import spatial_join, points_without_zone
from tessera.plans import geoposts
from tests.brute import brute_join


def _ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def zones_df(spark):
    square = _ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0))
    hole = _ring((1, 1), (3, 1), (3, 3), (1, 3), (1, 1))
    right = _ring((4, 0), (8, 0), (8, 4), (4, 4), (4, 0))
    island = _ring((10, 10), (11, 10), (11, 11), (10, 11), (10, 10))
    rows = [("A", "Same", [square, hole]), ("B", "Same", [right, island])]
    return spark.createDataFrame(rows, "zid string, name string, geometry array<array<struct<x:double,y:double>>>")


def points_df(spark):
    # Made-up points: inside, outside, in a hole, on an island part, on a shared edge, on a vertex, bad values.
    rows = [
        (1, "0.5", "0.5"), (2, "20", "20"), (3, "2", "2"), (4, "10.5", "10.5"), (5, "4", "2"),
        (6, "0", "0"), (7, None, "1"), (8, "NaN", "1"), (9, "abc", "1"), (10, "", "1"), (11, "3", "3"),
        (12, "0.5", "0.5"),
    ]
    return spark.createDataFrame(rows, "id long, lon string, lat string")


def test_hand_cases(spark):
    out = spatial_join(points_df(spark), zones_df(spark), x="lon", y="lat", cell_size=1.0)
    got = sorted((r.id, r.zid) for r in out.collect())
    # 3 is in the hole, 11 on the hole's corner (a ring counts as boundary), 5 on the shared edge.
    assert got == [(1, "A"), (4, "B"), (5, "A"), (5, "B"), (6, "A"), (11, "A"), (12, "A")]


def test_independent_of_cell_size(spark):
    base = None
    for cs in (0.25, 1.0, 3.0, 50.0):
        got = sorted((r.id, r.zid) for r in spatial_join(points_df(spark), zones_df(spark), x="lon", y="lat",
                                                         cell_size=cs).collect())
        base = base or got
        assert got == base


def test_unmatched_reasons(spark):
    out = points_without_zone(points_df(spark), zones_df(spark), x="lon", y="lat", cell_size=1.0)
    got = sorted((r.id, r.reason) for r in out.collect())
    assert got == [(2, "outside"), (3, "outside"), (7, "bad_coordinates"), (8, "bad_coordinates"),
                   (9, "bad_coordinates"), (10, "bad_coordinates")]


def test_counties_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    geo = spark.read.parquet(os.path.join(d, "geo_posts.parquet"))
    counties = spark.read.parquet(os.path.join(d, "counties.parquet"))
    got = sorted((r.id, r.GEOID) for r in geoposts.posts_in_counties(geo, counties).collect())
    pts = [(r.id, r.Longitude, r.Latitude) for r in geo.collect()]
    zones = [(r.GEOID, [[p.asDict() for p in ring] for ring in r.geometry]) for r in counties.collect()]
    assert got == brute_join(pts, zones)


def test_grid_choice_does_not_change_counties(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    geo = spark.read.parquet(os.path.join(d, "geo_posts.parquet"))
    counties = spark.read.parquet(os.path.join(d, "counties.parquet"))
    a = sorted(map(tuple, geoposts.posts_in_counties(geo, counties, cell_size=0.3).collect()))
    b = sorted(map(tuple, geoposts.posts_in_counties(geo.repartition(5), counties, cell_size=7.0).collect()))
    assert a == b


def test_zone_side_is_broadcast(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    geo = spark.read.parquet(os.path.join(d, "geo_posts.parquet"))
    counties = spark.read.parquet(os.path.join(d, "counties.parquet"))
    plan = geoposts.posts_in_counties(geo, counties)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rewritten_zone_files_are_not_served_from_cache(spark, tmp_dir):
    import os as _os

    path = _os.path.join(tmp_dir, "zones.parquet")
    zones_df(spark).write.parquet(path)
    pts = points_df(spark)
    first = sorted((r.id, r.zid) for r in spatial_join(pts, spark.read.parquet(path), x="lon", y="lat", cell_size=1.0).collect())
    from pyspark.sql import functions as F

    moved = zones_df(spark).withColumn("zid", F.concat("zid", F.lit("x")))
    moved.write.mode("overwrite").parquet(path)
    second = sorted((r.id, r.zid) for r in spatial_join(pts, spark.read.parquet(path), x="lon", y="lat", cell_size=1.0).collect())
    assert [z for _, z in second] == [z + "x" for _, z in first]


def test_shuffle_path_for_large_zone_side(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    geo = spark.read.parquet(os.path.join(d, "geo_posts.parquet")).select("id", "Longitude", "Latitude")
    counties = spark.read.parquet(os.path.join(d, "counties.parquet")).select("GEOID", "geometry")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spatial_join(geo, counties, x="Longitude", y="Latitude", broadcast_limit_bytes=0)
        plan = big._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.id, r.GEOID) for r in big.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    small = sorted((r.id, r.GEOID) for r in spatial_join(geo, counties, x="Longitude", y="Latitude").collect())
    assert got == small


def test_fine_grid_with_interior_cells_matches_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    geo = spark.read.parquet(os.path.join(d, "geo_posts.parquet"))
    counties = spark.read.parquet(os.path.join(d, "counties.parquet"))
    pts = [(r.id, r.Longitude, r.Latitude) for r in geo.collect()]
    zones = [(r.GEOID, [[p.asDict() for p in ring] for ring in r.geometry]) for r in counties.collect()]
    want = brute_join(pts, zones)
    for cs in (0.03, 0.1, 0.7):
        got = sorted((r.id, r.GEOID) for r in geoposts.posts_in_counties(geo, counties, cell_size=cs).collect())
        assert got == want
