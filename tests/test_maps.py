"""Jobs that store Shapefiles return what they computed, exactly."""

from tessera.plans import geoposts, sightings, zones


def _by_key(rows, key):
    return {getattr(r, key): tuple(r) for r in rows}


def test_keyword_map_round_trip(spark, sf001):
    geo = spark.read.parquet(f"{sf001}/geo_posts.parquet")
    counties = spark.read.parquet(f"{sf001}/counties.parquet")
    direct = geoposts.keyword_choropleth(geoposts.geotag_posts(geo, counties), counties).collect()
    stored = geoposts.run_keyword_choropleth(spark, sf001).collect()
    assert _by_key(stored, "CountyID") == _by_key(direct, "CountyID")


def test_species_map_round_trip(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sightings.parquet")
    zips = spark.read.parquet(f"{sf001}/zip_areas.parquet")
    direct = sightings.species_ratio_by_zip(sightings.prepare_sightings(raw, zips), zips).collect()
    stored = sightings.run_species_ratio_by_zip(spark, sf001).collect()
    assert _by_key(stored, "ZIPCode") == _by_key(direct, "ZIPCode")


def test_zip_layer_round_trip(spark, sf001):
    zips = spark.read.parquet(f"{sf001}/zip_areas.parquet")
    want = {r.ZCTA5CE10: r for r in zones.zip_land_share(zips).collect()}
    got = zones.run_write_zone_shapefile(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.ZCTA5CE10]
        assert (r.ALAND10, r.AWATER10, r.geometry) == (w.ALAND10, w.AWATER10, w.geometry)
        assert (r.share_of_l is None and w.share_of_land is None) or abs(r.share_of_l - w.share_of_land) <= 1e-9 * abs(w.share_of_land)
