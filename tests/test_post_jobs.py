import pytest

from tessera.plans import posts, sightings
from tests.compare import assert_same, duck

CASES = [
    ("top_countries", posts.run_top_countries, posts.TOP_COUNTRIES_SQL),
    ("top_languages", posts.run_top_languages, posts.TOP_LANGUAGES_SQL),
    ("top_country_languages", posts.run_top_country_languages, posts.TOP_COUNTRY_LANGUAGES_SQL),
    ("top_country_languages_full", posts.run_top_country_languages_full, posts.TOP_COUNTRY_LANGUAGES_FULL_SQL),
    ("country_language_lists", posts.run_country_language_lists, posts.COUNTRY_LANGUAGE_LISTS_SQL),
    ("correlation", posts.run_correlation, posts.FOLLOWERS_STATUSES_CORRELATION_SQL),
    ("correlation_skip", posts.run_correlation_skip_nulls, posts.FOLLOWERS_STATUSES_CORRELATION_SKIP_NULLS_SQL),
    ("top_hashtags", posts.run_top_hashtags, posts.TOP_HASHTAGS_SQL),
    ("hashtag_daily_counts", posts.run_hashtag_daily_counts, posts.HASHTAG_DAILY_COUNTS_SQL),
    ("top_hashtags_per_country", posts.run_top_hashtags_per_country, posts.TOP_HASHTAGS_PER_COUNTRY_SQL),
    ("hashtag_pairs", posts.run_hashtag_pairs, posts.HASHTAG_PAIRS_SQL),
    ("hashtag_bursts", posts.run_hashtag_bursts, posts.HASHTAG_BURSTS_SQL),
    ("unique_posts", posts.run_unique_posts, posts.UNIQUE_POSTS_SQL),
    ("user_latest_stats", posts.run_user_latest_stats, posts.USER_LATEST_STATS_SQL),
    ("top_users_by_posts", posts.run_top_users_by_posts, posts.TOP_USERS_BY_POSTS_SQL),
    ("posts_per_day_by_lang", posts.run_posts_per_day_by_lang, posts.POSTS_PER_DAY_BY_LANG_SQL),
    ("posts_validation", posts.run_posts_validation, posts.POSTS_VALIDATION_SQL),
    ("country_share_of_posts", posts.run_country_share_of_posts, posts.COUNTRY_SHARE_OF_POSTS_SQL),
    ("current_records", sightings.run_current_records, sightings.SIGHTINGS_CURRENT_RECORDS_SQL),
    ("sightings_validation", sightings.run_sightings_validation, sightings.SIGHTINGS_VALIDATION_SQL),
    ("checklist_summary", sightings.run_checklist_summary, sightings.CHECKLIST_SUMMARY_SQL),
    ("top_observers", sightings.run_top_observers, sightings.TOP_OBSERVERS_SQL),
    ("category_shares", sightings.run_category_shares, sightings.CATEGORY_SHARES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, table_dir, name, job, sql):
    assert_same(job(spark, table_dir).collect(), duck(table_dir).execute(sql).fetchall())


def test_normalized_matches_sql(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_posts.parquet")
    assert_same(posts.normalize_posts(raw).collect(), duck(sf001).execute(posts.NORMALIZE_POSTS_SQL).fetchall())
