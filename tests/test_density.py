from tessera.plans import geoposts


def test_density_of_posts(spark, tmp_dir):
    """Two squares that share an edge and one without land; the posts are made up for the test."""
    def square(x):
        return [[(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]]

    counties = spark.createDataFrame(
        [("01", "Same", 2_000_000, square(0.0)), ("02", "Same", 500_000, square(1.0)), ("03", "Sea", 0, square(5.0))],
        "GEOID string, NAME string, ALAND long, geometry array<array<struct<x: double, y: double>>>")
    geo = spark.createDataFrame([("1", "0.5"), ("0.5", "0.5"), ("0.5", "0.5"), ("5.5", "0.5"), ("9", "9"), (None, "x")],
                                "Longitude string, Latitude string")
    found = geoposts.post_density(geo, counties).orderBy("GEOID").select("GEOID", "NAME", "posts", "density").collect()
    assert [tuple(r) for r in found] == [("01", "Same", 3, 1.5), ("02", "Same", 1, 2.0), ("03", "Sea", 1, None)]
