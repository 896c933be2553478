import pytest

from tessera.plans import geoposts, sightings
from tests.compare import assert_same, duck

CASES = [
    ("posts_in_counties", geoposts.run_posts_in_counties, geoposts.POSTS_IN_COUNTIES_SQL),
    ("count_posts_by_county", geoposts.run_count_posts_by_county, geoposts.COUNT_POSTS_BY_COUNTY_SQL),
    ("count_posts_by_county_id", geoposts.run_count_posts_by_county_id, geoposts.COUNT_POSTS_BY_COUNTY_ID_SQL),
    ("keyword_count_by_county", geoposts.run_keyword_count_by_county, geoposts.KEYWORD_COUNT_BY_COUNTY_SQL),
    ("keyword_ratio_all_counties", geoposts.run_keyword_ratio_all_counties, geoposts.KEYWORD_RATIO_ALL_COUNTIES_SQL),
    ("keyword_daily_counts", geoposts.run_keyword_daily_counts, geoposts.KEYWORD_DAILY_COUNTS_SQL),
    ("top_keywords_by_county", geoposts.run_top_keywords_by_county, geoposts.TOP_KEYWORDS_BY_COUNTY_SQL),
    ("geo_keyword_top", geoposts.run_geo_keyword_top, geoposts.GEO_KEYWORD_TOP_SQL),
    ("keyword_share_trend", geoposts.run_keyword_share_trend, geoposts.KEYWORD_SHARE_TREND_SQL),
    ("unmatched_geo_posts", geoposts.run_unmatched_geo_posts, geoposts.UNMATCHED_GEO_POSTS_SQL),
    ("species_name_sample", sightings.run_species_name_sample, sightings.SPECIES_NAME_SAMPLE_SQL),
    ("species_totals_in_dates", sightings.run_species_totals_in_dates, sightings.SPECIES_TOTALS_IN_DATES_SQL),
    ("species_totals_by_year", sightings.run_species_totals_by_year, sightings.SPECIES_TOTALS_BY_YEAR_SQL),
    ("species_monthly_totals", sightings.run_species_monthly_totals, sightings.SPECIES_MONTHLY_TOTALS_SQL),
    ("species_first_last_seen", sightings.run_species_first_last_seen, sightings.SPECIES_FIRST_LAST_SEEN_SQL),
    ("species_richness_by_zip", sightings.run_species_richness_by_zip, sightings.SPECIES_RICHNESS_BY_ZIP_SQL),
    ("top_species_per_zip", sightings.run_top_species_per_zip, sightings.TOP_SPECIES_PER_ZIP_SQL),
    ("unmatched_sightings", sightings.run_unmatched_sightings, sightings.UNMATCHED_SIGHTINGS_SQL),
    ("zone_edge_sightings", sightings.run_zone_edge_sightings, sightings.ZONE_EDGE_SIGHTINGS_SQL),
    ("species_ratio_by_county", sightings.run_species_ratio_by_county, sightings.SPECIES_RATIO_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, table_dir, name, job, sql):
    assert_same(job(spark, table_dir).collect(), duck(table_dir).execute(sql).fetchall())


def test_geotag_matches_sql(spark, sf001):
    geo = spark.read.parquet(f"{sf001}/geo_posts.parquet")
    counties = spark.read.parquet(f"{sf001}/counties.parquet")
    got = geoposts.geotag_posts(geo, counties).collect()
    assert_same(got, duck(sf001).execute(geoposts.GEOTAG_POSTS_SQL).fetchall())


def test_prepare_matches_sql(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sightings.parquet")
    zips = spark.read.parquet(f"{sf001}/zip_areas.parquet")
    got = sightings.prepare_sightings(raw, zips).collect()
    assert_same(got, duck(sf001).execute(sightings.PREPARE_SIGHTINGS_SQL).fetchall())


def test_county_map_round_trip(spark, sf001):
    got = {r.GEOID: (r.NAME, r.ratio, r.geometry) for r in sightings.run_species_ratio_by_county_map(spark, sf001).collect()}
    want = {r.GEOID: (r.NAME, r.ratio) for r in sightings.run_species_ratio_by_county(spark, sf001).collect()}
    assert {k: v[:2] for k, v in got.items()} == want
    counties = {r.GEOID: r.geometry for r in spark.read.parquet(f"{sf001}/counties.parquet").collect()}
    assert all(got[k][2] == counties[k] for k in got)
