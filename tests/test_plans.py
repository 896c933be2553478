"""Physical-plan checks: work stays in the JVM, scans read only what a job needs."""

import pytest

from tessera.plans import checklists, geoposts, logs, posts, sightings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    logs.run_count_by_code, logs.run_sessions, logs.run_repeated_lines, logs.run_top_missing_urls,
    posts.run_top_country_languages, posts.run_hashtag_pairs, posts.run_top_hashtags_per_country,
    posts.run_user_latest_stats, geoposts.run_keyword_ratio_all_counties, geoposts.run_top_keywords_by_county,
    sightings.run_top_species_per_zip, sightings.run_zone_edge_sightings, sightings.run_checklist_summary,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES), p


def test_log_scan_reads_only_lines(spark, sf001):
    p = plan(logs.run_count_by_code(spark, sf001))
    assert "ReadSchema: struct<line:string>" in p


def test_page_transitions_read_the_log_once(spark, sf001):
    df = logs.run_page_transitions(spark, sf001)
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert final.count("Scan parquet") == 1 and final.count("Window") == 1, final


def test_current_records_read_only_used_columns(spark, sf001):
    p = plan(sightings.run_category_shares(spark, sf001))
    assert "locality" not in p and "scientific_name" not in p, p
    assert "WindowGroupLimit" in p and "Partial" in p


def test_species_trend_joins_stored_years(spark, sf001):
    p = plan(checklists.run_species_trend(spark, sf001))
    assert p.count("Scan parquet") == 1 and "BroadcastHashJoin" in p and "SortMergeJoin" not in p, p


def test_post_scan_prunes_nested_fields(spark, sf001):
    p = plan(posts.run_top_hashtags(spark, sf001))
    assert "ReadSchema: struct<entities:struct<hashtags:array<struct<text:string>>>>" in p


def test_share_is_one_scan_one_shuffle(spark, sf001):
    df = geoposts.keyword_share(
        geoposts.geotag_posts(spark.read.parquet(f"{sf001}/geo_posts.parquet"),
                              spark.read.parquet(f"{sf001}/counties.parquet")),
        "concert", keep_unmatched=True)
    p = plan(df)
    assert p.count("Scan parquet") == 1
    assert "SortMergeJoin" not in p


def test_top_k_uses_partial_group_limit(spark, sf001):
    df = posts.run_top_hashtags_per_country(spark, sf001)
    df.collect()
    p = plan(df)
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_k_needs_no_full_sort(spark, sf001):
    p = plan(posts.run_top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize("job", [geoposts.run_unmatched_geo_posts, sightings.run_zone_edge_sightings,
                                 geoposts.run_posts_in_counties],
                         ids=["unmatched_geo_posts", "zone_edge_sightings", "posts_in_counties"])
def test_point_side_never_shuffles(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning" not in p and "SortMergeJoin" not in p
