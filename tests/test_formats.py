import os

from tessera.plans import posts
from tessera.plans.posts import RAW_POST_SCHEMA


def test_json_and_parquet_copies_agree(spark, sf001, tmp_dir):
    raw_json = os.path.join(tmp_dir, "raw")
    spark.read.parquet(os.path.join(sf001, "raw_posts.parquet")).write.json(raw_json)
    js, pq = os.path.join(tmp_dir, "posts.json"), os.path.join(tmp_dir, "posts.parquet")
    posts.run_normalize_posts(spark, raw_json, js, pq)
    posts.run_normalize_posts(spark, raw_json, js, pq)
    a, b = posts.load_posts(spark, js), posts.load_posts(spark, pq)
    assert a.schema == b.schema
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    raw = spark.read.schema(RAW_POST_SCHEMA).json(raw_json)
    for job in (posts.top_countries, posts.top_languages, posts.top_country_languages, posts.top_hashtags,
                posts.followers_statuses_correlation):
        want = [tuple(r) for r in job(raw).collect()]
        assert [tuple(r) for r in job(a).collect()] == want
        assert [tuple(r) for r in job(b).collect()] == want
