"""Approximate jobs stay within their stated error of exact answers."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import logs, posts, sightings


def test_daily_hosts_within_five_percent(spark, sf001):
    approx = {r.day: (r.hosts_estimate, r.requests) for r in logs.run_approx_daily_unique_hosts(spark, sf001).collect()}
    exact = {r.day: (r.hosts, r.requests) for r in logs.run_daily_unique_hosts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for d, (est, req) in approx.items():
        assert req == exact[d][1]
        assert abs(est - exact[d][0]) <= 0.05 * exact[d][0]


def test_users_by_country_within_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_posts.parquet")
    exact = {r.c: (r.u, r.n) for r in raw.groupBy(F.col("place.country_code").alias("c")).agg(
        F.count_distinct("user.id").alias("u"), F.count("*").alias("n")).collect()}
    for r in posts.approx_distinct_users_by_country(raw).collect():
        u, n = exact[r.country_code]
        assert r.posts == n
        assert abs(r.users_estimate - u) <= (1 if u < 20 else 0.05 * u)


def test_species_richness_within_bounds(spark, sf001):
    approx = {r.ZIPCode: (r.species_estimate, r.rows) for r in sightings.run_approx_species_richness_by_zip(spark, sf001).collect()}
    exact = {r.ZIPCode: (r.species, r.rows) for r in sightings.run_species_richness_by_zip(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for z, (est, rows) in approx.items():
        s = exact[z][0]
        assert rows == exact[z][1] and abs(est - s) <= (1 if s < 20 else 0.05 * s)


def test_percentiles_are_group_values_near_rank(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")
    rec = logs.parse_log(lines).filter("bytes IS NOT NULL").select("response", "bytes").collect()
    groups = {}
    for r in rec:
        groups.setdefault(r.response, []).append(r.bytes)
    for r in logs.approx_bytes_percentiles_by_code(lines).collect():
        values = sorted(groups[r.response])
        assert r.n == len(values)
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x <= v) / len(values)
            strictly = sum(1 for x in values if x < v) / len(values)
            # v is a value of the group whose rank interval comes within 0.01 of p
            assert strictly - 0.01 <= p <= below + 0.01 or len(values) < 100


@pytest.mark.parametrize("tracked", [1024, 10_000])
def test_frequent_hashtags_error_bound(spark, sf001, tracked):
    raw = spark.read.parquet(f"{sf001}/raw_posts.parquet").repartition(4)
    occ = raw.select(F.explode("entities.hashtags.text").alias("h"))
    exact = {r.h: r.n for r in occ.groupBy("h").agg(F.count("*").alias("n")).collect()}
    n_total = sum(exact.values())
    got = posts.approx_top_hashtags(raw, 10, tracked).collect()
    assert len(got) == min(10, len(exact))
    for r in got:
        true = exact[r.hashtag]
        assert abs(r.estimated_count - true) <= 3.5 * n_total / tracked
    if tracked >= 1000:
        tenth = sorted(exact.values(), reverse=True)[9]
        names = {r.hashtag for r in got}
        assert all(h in names for h, c in exact.items() if c > tenth + 0.002 * n_total)
        assert all(exact[h] >= tenth - 0.002 * n_total for h in names)
