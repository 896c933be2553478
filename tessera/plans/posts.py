"""Nested social-post jobs.

Raw posts are JSON records with nested ``place``, ``user`` and
``entities.hashtags``; normalized posts keep pruned structs, a real timestamp
and a flat ``hashtags`` list. The ranking jobs accept either form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tessera.functions.nested import hashtag_texts, prune_struct
from tessera.functions.numeric import ratio
from tessera.functions.text import INTEGER_PATTERN, to_long, trim_ws
from tessera.functions.time import epoch_ms_day, millis_in_calendar, millis_to_timestamp
from tessera.operators.asof import value_as_of
from tessera.operators.relational import pearson, top_k, top_k_per_group
from tessera.operators.sessions import sessionize
from tessera.session import fresh_path
from tessera.sources.files import load_table, read_by_extension, read_json, write_json, write_parquet

RAW_POST_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("created_at", StringType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("timestamp_ms", StringType()),
    StructField("place", StructType([
        StructField("country_code", StringType()),
        StructField("name", StringType()),
        StructField("place_type", StringType()),
        StructField("full_name", StringType()),
    ])),
    StructField("user", StructType([
        StructField("id", LongType()),
        StructField("screen_name", StringType()),
        StructField("followers_count", LongType()),
        StructField("statuses_count", LongType()),
        StructField("verified", BooleanType()),
    ])),
    StructField("entities", StructType([
        StructField("hashtags", ArrayType(StructType([
            StructField("text", StringType()),
            StructField("indices", ArrayType(IntegerType())),
        ]))),
    ])),
    StructField("retweet_count", LongType()),
])

PLACE_FIELDS = ["country_code", "name", "place_type"]
USER_FIELDS = ["followers_count", "statuses_count", "id"]

NORMALIZED_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("text", StringType()),
    StructField("place", StructType([StructField(f, StringType()) for f in PLACE_FIELDS])),
    StructField("user", StructType([StructField(f, LongType()) for f in USER_FIELDS])),
    StructField("time", TimestampType()),
    StructField("hashtags", ArrayType(StringType())),
    StructField("lang", StringType()),
])


def normalize_posts(raw: DataFrame) -> DataFrame:
    """Raw posts to ``id, text, place, user, time, hashtags, lang`` in one projection.

    Only the nested fields used are read, so Parquet input prunes the rest.
    """
    return raw.select(
        "id",
        "text",
        prune_struct(F.col("place"), PLACE_FIELDS).alias("place"),
        prune_struct(F.col("user"), USER_FIELDS).alias("user"),
        millis_to_timestamp(F.col("timestamp_ms")).alias("time"),
        hashtag_texts(F.col("entities.hashtags")).alias("hashtags"),
        "lang",
    )


def run_normalize_posts(spark: SparkSession, raw_json_path: str, json_out: str, parquet_out: str,
                        mode: str = "overwrite") -> None:
    """Read raw JSON Lines with the declared schema, then write JSON Lines and Parquet.

    By default a rerun replaces both outputs (Spark's ``overwrite`` save mode);
    pass ``mode="errorifexists"`` to refuse existing output instead. The JSON
    copy is written from the stored Parquet, so the raw input is parsed once.
    """
    posts = normalize_posts(read_json(spark, raw_json_path, RAW_POST_SCHEMA))
    write_parquet(posts, parquet_out, mode=mode)
    write_json(spark.read.parquet(parquet_out), json_out, mode=mode)


def load_posts(spark: SparkSession, path: str) -> DataFrame:
    """Prepared posts from ``.json`` (JSON Lines) or ``.parquet``; other suffixes raise."""
    return read_by_extension(spark, path, NORMALIZED_SCHEMA)


def _is_normalized(posts: DataFrame) -> bool:
    return "hashtags" in posts.columns and "entities" not in posts.columns


def hashtags_of(posts: DataFrame) -> Column:
    """The hashtag texts of a raw or normalized post."""
    return F.col("hashtags") if _is_normalized(posts) else hashtag_texts(F.col("entities.hashtags"))


def time_ms_of(posts: DataFrame) -> Column:
    """Post time as epoch milliseconds, null when unusable."""
    if _is_normalized(posts):
        return F.unix_millis(F.col("time"))
    return millis_in_calendar(to_long(trim_ws(F.col("timestamp_ms"))))


def top_countries(posts: DataFrame, k: int = 5) -> DataFrame:
    """``country_code, tweet_count`` of the k busiest country codes; null ranks like any key."""
    return top_k(posts.select(F.col("place.country_code").alias("country_code")), "country_code", k, "tweet_count")


def top_languages(posts: DataFrame, k: int = 5) -> DataFrame:
    """``lang, tweet_count`` of the k most used languages."""
    return top_k(posts.select("lang"), "lang", k, "tweet_count")


def _country_lang_counts(posts: DataFrame, countries: int) -> tuple[DataFrame, DataFrame]:
    """Per-(country, lang) row counts, and the top countries with their row counts."""
    cl = posts.groupBy(F.col("place.country_code").alias("country"), "lang").agg(F.count(F.lit(1)).alias("n"))
    top = (
        cl.groupBy("country").agg(F.sum("n").alias("count"))
        .orderBy(F.desc("count"), F.col("country").asc_nulls_last())
        .limit(countries)
    )
    return cl, top


def _top_langs(posts: DataFrame, countries: int, langs: int) -> DataFrame:
    cl, top = _country_lang_counts(posts, countries)
    # ``top`` holds at most ``countries`` rows, so broadcasting it is bounded.
    t = F.broadcast(top.withColumnRenamed("country", "_c"))
    j = cl.join(t, cl["country"].eqNullSafe(t["_c"]), "inner").drop("_c")
    # The null language is ranked last and dropped after ranking. A filter
    # before it would be pushed into one branch of the scan and make the
    # country totals and the language counts read the posts twice.
    j = j.withColumn("_score", F.when(F.col("lang").isNull(), F.lit(-1)).otherwise(F.col("n")))
    ranked = top_k_per_group(j, "country", "lang", "_score", langs).filter(F.col("lang").isNotNull())
    return ranked.withColumn("lang_percent", ratio(F.col("n"), F.col("count")))


def top_country_languages_full(posts: DataFrame, countries: int = 5, langs: int = 5) -> DataFrame:
    """Up to ``countries * langs`` rows ``country, count, lang, lang_percent``."""
    return _top_langs(posts, countries, langs).select("country", "count", "lang", "lang_percent")


def top_country_languages(posts: DataFrame, countries: int = 5, langs: int = 5, limit: int | None = 5) -> DataFrame:
    """Leading languages of the busiest countries, cut to ``limit`` rows (None keeps all)."""
    out = top_country_languages_full(posts, countries, langs).orderBy(
        F.desc("count"), F.desc("lang_percent"), F.col("country").asc_nulls_last(), F.asc("lang")
    )
    return out.limit(limit) if limit is not None else out


def country_language_lists(posts: DataFrame, countries: int = 5, langs: int = 5) -> DataFrame:
    """``country, tweet_count, top_langs`` with ``top_langs`` an array of (lang, count), most frequent first."""
    _, top = _country_lang_counts(posts, countries)
    ranked = _top_langs(posts, countries, langs)
    # At most ``langs`` rows per country reach this list, so it stays small.
    lists = ranked.groupBy("country").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("n")).alias("_neg"), F.col("lang"), F.col("n").alias("count"))
    )).alias("_l"))
    t = top.withColumnRenamed("country", "_c")
    out = t.join(lists, t["_c"].eqNullSafe(lists["country"]), "left")
    top_langs = F.coalesce(
        F.transform("_l", lambda s: F.struct(s["lang"].alias("lang"), s["count"].alias("count"))),
        F.array().cast("array<struct<lang:string,count:bigint>>"),
    )
    return out.select(F.col("_c").alias("country"), F.col("count").alias("tweet_count"), top_langs.alias("top_langs"))


def followers_statuses_correlation(posts: DataFrame, nulls: str = "zero") -> DataFrame:
    """Pearson correlation of ``user.statuses_count`` and ``user.followers_count`` per post: ``corr``."""
    return pearson(posts, F.col("user.statuses_count"), F.col("user.followers_count"), nulls=nulls, name="corr")


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence (``hashtag``), with the post's other columns."""
    return posts.select("*", F.explode(hashtags_of(posts)).alias("hashtag"))


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """``hashtags, hashtag_count`` of the k most used texts, ties by text."""
    occ = posts.select(F.explode(hashtags_of(posts)).alias("hashtags"))
    return top_k(occ, "hashtags", k, "hashtag_count")


def hashtag_daily_counts(posts: DataFrame) -> DataFrame:
    """``day, hashtag, occurrences`` per UTC day."""
    ms = time_ms_of(posts)
    occ = posts.select(ms.alias("_ms"), F.explode(hashtags_of(posts)).alias("hashtag")).filter(F.col("_ms").isNotNull())
    return occ.groupBy(epoch_ms_day(F.col("_ms")).alias("day"), "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))


def trending_hashtags(posts: DataFrame, k: int = 10, span: int = 7) -> DataFrame:
    """Per day, the k hashtags that gained most posts over the past ``span`` days against as many days before:
    ``day, rank, hashtag, recent, before, gain``.

    A day's count of a hashtag is dealt to the days it matters for, so only
    daily totals are multiplied, never posts.
    """
    dated = posts.select("id", epoch_ms_day(time_ms_of(posts)).alias("on"), hashtags_of(posts).alias("tags")).filter("on IS NOT NULL")
    daily = dated.select("id", "on", F.explode("tags").alias("hashtag")).filter("hashtag IS NOT NULL").groupBy("on", "hashtag").agg(
        F.count_distinct("id").alias("posts"))
    dealt = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * span - 1))).alias("age"))
    dealt = dealt.withColumn("day", F.date_add("on", F.col("age"))).join(dated.select(F.col("on").alias("day")).distinct(), "day")
    recent, before = (F.coalesce(F.sum(F.when(c, F.col("posts"))), F.lit(0)) for c in (F.col("age") < span, F.col("age") >= span))
    gains = dealt.groupBy("day", "hashtag").agg(recent.alias("recent"), before.alias("before"))
    gains = gains.withColumn("gain", F.col("recent") - F.col("before")).filter("gain > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "hashtag"))
    return gains.withColumn("rank", rank).filter(F.col("rank") <= k).select("day", "rank", "hashtag", "recent", "before", "gain")


def top_hashtags_per_country(posts: DataFrame, k: int = 5) -> DataFrame:
    """``country_code, rank, hashtag, occurrences, share`` for the k most used hashtags of each country.

    Country totals come from their own aggregate, so ranking needs only the
    partial per-group limit and never holds a whole country in one task.
    """
    occ = posts.select(F.col("place.country_code").alias("country_code"), F.explode(hashtags_of(posts)).alias("hashtag"))
    per = occ.groupBy("country_code", "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    # Totals from the per-hashtag counts reuse their shuffle instead of rereading the posts.
    totals = per.groupBy("country_code").agg(F.sum("occurrences").alias("_total")).withColumnRenamed("country_code", "_c")
    ranked = top_k_per_group(per, "country_code", "hashtag", "occurrences", k)
    j = ranked.join(totals, ranked["country_code"].eqNullSafe(totals["_c"]), "inner")
    return j.select("country_code", F.col("rank").cast("int").alias("rank"), "hashtag", "occurrences",
                    ratio(F.col("occurrences"), F.col("_total")).alias("share"))


def hashtag_pairs(posts: DataFrame, k: int = 50) -> DataFrame:
    """``tag_a, tag_b, posts`` for the k pairs of distinct texts found together in most posts.

    Pairs are built inside each post from its own distinct tags, so their
    number is bounded by one post's tags, never by a group of posts; the
    counts are then one partial aggregate and a top-k.
    """
    tags = F.array_distinct(F.filter(hashtags_of(posts), lambda t: t.isNotNull()))
    pairs = F.flatten(F.transform(
        tags, lambda a: F.transform(F.filter(tags, lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))
    ))
    p = posts.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    agg = p.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
    return agg.orderBy(F.desc("posts"), "tag_a", "tag_b").limit(k)


def hashtag_bursts(posts: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Runs of use of each hashtag: ``hashtag, start, end, occurrences``.

    A burst ends when the hashtag is unused for more than ``gap_seconds``
    (a gap of exactly that length continues it). Times are whole epoch
    seconds of the post time (UTC); ``start`` and ``end`` are timestamps.
    Posts without a usable time are left out; repeats count each time.
    """
    ms = time_ms_of(posts)
    occ = posts.select(F.floor(ms / 1000).alias("_s"), F.explode(hashtags_of(posts)).alias("hashtag"))
    occ = occ.filter(F.col("_s").isNotNull() & F.col("hashtag").isNotNull())
    s = sessionize(occ, ["hashtag"], "_s", gap_seconds)
    return s.select("hashtag", F.timestamp_seconds("start").alias("start"), F.timestamp_seconds("end").alias("end"),
                    F.col("events").alias("occurrences"))


def unique_posts(raw: DataFrame) -> DataFrame:
    """One normalized row per post id; copies collapse map-side before the shuffle."""
    return normalize_posts(raw).dropDuplicates(["id"])


def user_latest_stats(raw: DataFrame) -> DataFrame:
    """``user_id, posts, last_time, followers_count, statuses_count`` from each author's latest post."""
    ms = time_ms_of(raw)
    r = raw.select(F.col("user.id").alias("user_id"), F.col("id"), ms.alias("_ms"),
                   F.col("user.followers_count").alias("f"), F.col("user.statuses_count").alias("s"))
    r = r.filter(F.col("user_id").isNotNull() & F.col("_ms").isNotNull())
    latest = F.max_by(F.struct("f", "s"), F.struct("_ms", "id"))
    out = r.groupBy("user_id").agg(
        F.count_distinct("id").alias("posts"), F.max("_ms").alias("_last"), latest.alias("_v")
    )
    return out.select("user_id", "posts", F.timestamp_millis("_last").alias("last_time"),
                      F.col("_v.f").alias("followers_count"), F.col("_v.s").alias("statuses_count"))


def top_users_by_posts(raw: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, screen_name, posts`` of the k authors with most distinct posts."""
    r = raw.select(F.col("user.id").alias("user_id"), "id", F.col("user.screen_name").alias("screen_name"))
    r = r.filter(F.col("user_id").isNotNull())
    out = r.groupBy("user_id").agg(F.count_distinct("id").alias("posts"),
                                   F.max_by("screen_name", "id").alias("screen_name"))
    return out.orderBy(F.desc("posts"), "user_id").limit(k).select("user_id", "screen_name", "posts")


def posts_per_day_by_lang(posts: DataFrame) -> DataFrame:
    """``day, lang, posts`` per UTC day."""
    ms = time_ms_of(posts)
    p = posts.select(ms.alias("_ms"), "lang").filter(F.col("_ms").isNotNull())
    return p.groupBy(epoch_ms_day(F.col("_ms")).alias("day"), "lang").agg(F.count(F.lit(1)).alias("posts"))


def posts_validation(raw: DataFrame) -> DataFrame:
    """One row ``id, problem`` per problem of a raw post (bad_time, no_user, no_followers, empty_country).

    A time is bad if it is no whole number, not if it lies far from today.
    """
    is_whole = F.coalesce(trim_ws(F.col("timestamp_ms")).rlike(INTEGER_PATTERN), F.lit(False))
    problems = F.array(
        F.when(~is_whole, F.lit("bad_time")),
        F.when(F.col("user").isNull(), F.lit("no_user")),
        F.when(F.col("user").isNotNull() & F.col("user.followers_count").isNull(), F.lit("no_followers")),
        F.when(F.col("place").isNotNull() & F.coalesce(F.col("place.country_code"), F.lit("")).eqNullSafe(""),
               F.lit("empty_country")),
    )
    return raw.select("id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def country_share_of_posts(posts: DataFrame) -> DataFrame:
    """``country_code, posts, share`` of every country key, null (no place) included."""
    per = posts.groupBy(F.col("place.country_code").alias("country_code")).agg(F.count(F.lit(1)).alias("posts"))
    # One row per country code: a bounded set, so the grand total is a window over it.
    return per.withColumn("share", ratio(F.col("posts"), F.sum("posts").over(Window.partitionBy())))


def approx_distinct_users_by_country(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``country_code, users_estimate, posts`` with HyperLogLog++ distinct authors."""
    return posts.groupBy(F.col("place.country_code").alias("country_code")).agg(
        F.approx_count_distinct("user.id", rsd).alias("users_estimate"), F.count(F.lit(1)).alias("posts")
    )


def approx_top_hashtags(posts: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """``hashtag, estimated_count`` for the k most frequent texts in bounded memory.

    Every occurrence counts, null texts included. The sketch tracks ``tracked``
    texts, which bounds its error by a small multiple of occurrences / tracked;
    nulls are counted exactly beside it.
    """
    occ = posts.select(F.explode(hashtags_of(posts)).alias("hashtag"))
    top = occ.agg(F.expr(f"approx_top_k(hashtag, {k}, {tracked}) FILTER (WHERE hashtag IS NOT NULL)").alias("top"),
                  F.count_if(F.col("hashtag").isNull()).alias("nulls"))
    texts = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("hashtag"), F.col("t.count").alias("estimated_count"))
    nulls = top.filter("nulls > 0").select(F.lit(None).cast("string"), "nulls")
    return texts.union(nulls).orderBy(F.desc("estimated_count"), "hashtag").limit(k)


# ---------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_posts")


def run_top_countries(spark, data_dir):
    return top_countries(_raw(spark, data_dir))


def run_top_languages(spark, data_dir):
    return top_languages(_raw(spark, data_dir))


def run_top_country_languages(spark, data_dir):
    return top_country_languages(_raw(spark, data_dir))


def run_top_country_languages_full(spark, data_dir):
    return top_country_languages_full(_raw(spark, data_dir))


def run_country_language_lists(spark, data_dir):
    return country_language_lists(_raw(spark, data_dir))


def run_correlation(spark, data_dir):
    return followers_statuses_correlation(_raw(spark, data_dir), "zero")


def run_correlation_skip_nulls(spark, data_dir):
    return followers_statuses_correlation(_raw(spark, data_dir), "skip")


def run_top_hashtags(spark, data_dir):
    return top_hashtags(_raw(spark, data_dir))


def run_hashtag_daily_counts(spark, data_dir):
    return hashtag_daily_counts(_raw(spark, data_dir))


def run_top_hashtags_per_country(spark, data_dir):
    return top_hashtags_per_country(_raw(spark, data_dir))


def run_hashtag_pairs(spark, data_dir):
    return hashtag_pairs(_raw(spark, data_dir))


def run_hashtag_bursts(spark, data_dir):
    return hashtag_bursts(_raw(spark, data_dir))


def run_unique_posts(spark, data_dir):
    return unique_posts(_raw(spark, data_dir))


def run_user_latest_stats(spark, data_dir):
    return user_latest_stats(_raw(spark, data_dir))


def run_top_users_by_posts(spark, data_dir):
    return top_users_by_posts(_raw(spark, data_dir))


def run_posts_per_day_by_lang(spark, data_dir):
    return posts_per_day_by_lang(_raw(spark, data_dir))


def run_posts_validation(spark, data_dir, quarantine_out: str | None = None):
    """Write flagged posts to a quarantine folder and read them back."""
    quarantine_out = quarantine_out or fresh_path(spark, "posts-quarantine")
    write_parquet(posts_validation(_raw(spark, data_dir)), quarantine_out)
    return spark.read.parquet(quarantine_out)


def run_country_share_of_posts(spark, data_dir):
    return country_share_of_posts(_raw(spark, data_dir))


def run_approx_distinct_users_by_country(spark, data_dir):
    return approx_distinct_users_by_country(_raw(spark, data_dir))


def run_approx_top_hashtags(spark, data_dir):
    return approx_top_hashtags(_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a table ``raw_posts``, stating what each job returns.

_MS_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(timestamp_ms, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
  THEN TRY_CAST(regexp_replace(timestamp_ms, '^\s+|\s+$', '', 'g') AS BIGINT) END"""
_MS_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER))"
_TAGS_SQL = "list_transform(entities.hashtags, lambda h: h.text)"

TOP_COUNTRIES_SQL = """
SELECT place.country_code AS country_code, count(*) AS tweet_count FROM raw_posts
GROUP BY 1 ORDER BY tweet_count DESC, country_code NULLS LAST LIMIT 5
"""

TOP_LANGUAGES_SQL = """
SELECT lang, count(*) AS tweet_count FROM raw_posts GROUP BY 1 ORDER BY tweet_count DESC, lang NULLS LAST LIMIT 5
"""

_COUNTRY_LANGS_SQL = """
WITH cl AS (SELECT place.country_code AS country, lang, count(*) AS n FROM raw_posts GROUP BY 1, 2),
top AS (SELECT country, sum(n) AS count FROM cl GROUP BY 1 ORDER BY count DESC, country NULLS LAST LIMIT 5),
r AS (
  SELECT cl.country, top.count, cl.lang, cl.n,
         row_number() OVER (PARTITION BY cl.country ORDER BY cl.n DESC, cl.lang) AS rk
  FROM cl JOIN top ON cl.country IS NOT DISTINCT FROM top.country WHERE cl.lang IS NOT NULL
)
"""

TOP_COUNTRY_LANGUAGES_FULL_SQL = _COUNTRY_LANGS_SQL + """
SELECT country, CAST(count AS BIGINT) AS count, lang, n / count AS lang_percent FROM r WHERE rk <= 5
"""

TOP_COUNTRY_LANGUAGES_SQL = TOP_COUNTRY_LANGUAGES_FULL_SQL + """
ORDER BY count DESC, lang_percent DESC, country NULLS LAST, lang LIMIT 5
"""

COUNTRY_LANGUAGE_LISTS_SQL = _COUNTRY_LANGS_SQL + """
, lists AS (
  SELECT country, list({'lang': lang, 'count': n} ORDER BY n DESC, lang) AS top_langs FROM r WHERE rk <= 5
  GROUP BY country
)
SELECT top.country, CAST(top.count AS BIGINT) AS tweet_count, coalesce(lists.top_langs, []) AS top_langs
FROM top LEFT JOIN lists ON top.country IS NOT DISTINCT FROM lists.country
"""

FOLLOWERS_STATUSES_CORRELATION_SQL = """
SELECT corr(coalesce(user.statuses_count, 0), coalesce(user.followers_count, 0)) AS corr FROM raw_posts
"""

FOLLOWERS_STATUSES_CORRELATION_SKIP_NULLS_SQL = """
SELECT corr(user.statuses_count, user.followers_count) AS corr FROM raw_posts
"""

TOP_HASHTAGS_SQL = f"""
WITH o AS (SELECT unnest({_TAGS_SQL}) AS hashtags FROM raw_posts)
SELECT hashtags, count(*) AS hashtag_count FROM o GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""

HASHTAG_DAILY_COUNTS_SQL = f"""
WITH o AS (SELECT {_MS_SQL} AS ms, unnest({_TAGS_SQL}) AS hashtag FROM raw_posts)
SELECT {_MS_DAY_SQL} AS day, hashtag, count(*) AS occurrences FROM o WHERE ms IS NOT NULL GROUP BY 1, 2
"""

TOP_HASHTAGS_PER_COUNTRY_SQL = f"""
WITH o AS (SELECT place.country_code AS country_code, unnest({_TAGS_SQL}) AS hashtag FROM raw_posts),
per AS (SELECT country_code, hashtag, count(*) AS occ FROM o GROUP BY 1, 2),
tot AS (SELECT country_code, sum(occ) AS t FROM per GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY occ DESC, hashtag NULLS LAST) AS rk FROM per)
SELECT r.country_code, CAST(rk AS INTEGER) AS rank, hashtag, occ AS occurrences, occ / t AS share
FROM r JOIN tot ON r.country_code IS NOT DISTINCT FROM tot.country_code WHERE rk <= 5
"""

HASHTAG_PAIRS_SQL = f"""
WITH t AS (SELECT list_distinct(list_filter({_TAGS_SQL}, lambda x: x IS NOT NULL)) AS tags FROM raw_posts),
p AS (
  SELECT unnest(flatten(list_transform(tags, lambda a: list_transform(list_filter(tags, lambda b: b > a),
         lambda b: {{'tag_a': a, 'tag_b': b}})))) AS pr FROM t
)
SELECT pr.tag_a AS tag_a, pr.tag_b AS tag_b, count(*) AS posts FROM p GROUP BY 1, 2
ORDER BY posts DESC, tag_a, tag_b LIMIT 50
"""

_NORMALIZED_SQL = f"""
SELECT id, text,
  {{'country_code': place.country_code, 'name': place.name, 'place_type': place.place_type}} AS place,
  {{'followers_count': user.followers_count, 'statuses_count': user.statuses_count, 'id': user.id}} AS "user",
  epoch_ms({_MS_SQL}) AS "time", {_TAGS_SQL} AS hashtags, lang
FROM raw_posts
"""

NORMALIZE_POSTS_SQL = _NORMALIZED_SQL

UNIQUE_POSTS_SQL = f"SELECT DISTINCT * FROM ({_NORMALIZED_SQL})"

USER_LATEST_STATS_SQL = f"""
WITH r AS (
  SELECT user.id AS user_id, id, {_MS_SQL} AS ms, user.followers_count AS f, user.statuses_count AS s FROM raw_posts
), l AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ms DESC, id DESC) AS rn
  FROM r WHERE user_id IS NOT NULL AND ms IS NOT NULL
)
SELECT user_id, count(DISTINCT id) AS posts, epoch_ms(max(ms)) AS last_time,
       max(f) FILTER (WHERE rn = 1) AS followers_count, max(s) FILTER (WHERE rn = 1) AS statuses_count
FROM l GROUP BY user_id
"""

TOP_USERS_BY_POSTS_SQL = """
WITH r AS (SELECT user.id AS user_id, id, user.screen_name AS screen_name FROM raw_posts WHERE user.id IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS rn FROM r)
SELECT user_id, max(screen_name) FILTER (WHERE rn = 1) AS screen_name, count(DISTINCT id) AS posts
FROM l GROUP BY user_id ORDER BY posts DESC, user_id LIMIT 10
"""

POSTS_PER_DAY_BY_LANG_SQL = f"""
WITH o AS (SELECT {_MS_SQL} AS ms, lang FROM raw_posts)
SELECT {_MS_DAY_SQL} AS day, lang, count(*) AS posts FROM o WHERE ms IS NOT NULL GROUP BY 1, 2
"""

POSTS_VALIDATION_SQL = f"""
SELECT id, 'bad_time' AS problem FROM raw_posts
WHERE NOT coalesce(regexp_full_match(regexp_replace(timestamp_ms, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+'), false)
UNION ALL SELECT id, 'no_user' FROM raw_posts WHERE user IS NULL
UNION ALL SELECT id, 'no_followers' FROM raw_posts WHERE user IS NOT NULL AND user.followers_count IS NULL
UNION ALL SELECT id, 'empty_country' FROM raw_posts WHERE place IS NOT NULL AND coalesce(place.country_code, '') = ''
"""

COUNTRY_SHARE_OF_POSTS_SQL = """
SELECT place.country_code AS country_code, count(*) AS posts, count(*) / (SELECT count(*) FROM raw_posts) AS share
FROM raw_posts GROUP BY 1
"""

HASHTAG_BURSTS_SQL = f"""
WITH o AS (SELECT CAST(floor(({_MS_SQL}) / 1000) AS BIGINT) AS t, unnest({_TAGS_SQL}) AS hashtag FROM raw_posts),
e AS (SELECT * FROM o WHERE t IS NOT NULL AND hashtag IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY hashtag ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY hashtag ORDER BY t) > 3600 THEN 1 ELSE 0 END AS new_s FROM e),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY hashtag ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT hashtag, make_timestamp(min(t) * 1000000) AS start, make_timestamp(max(t) * 1000000) AS "end",
       count(*) AS occurrences
FROM s GROUP BY hashtag, sid
"""


def run_trending_hashtags(spark, data_dir):
    return trending_hashtags(_raw(spark, data_dir))


def author_growth(posts: DataFrame, days: int = 7) -> DataFrame:
    """Followers of each post's author then and ``days`` earlier: ``id, user_id, time, followers, followers_week_before, gained``.

    Followers are those of the author's latest post up to the moment that tells
    them; of posts in the same millisecond the one with the greatest id counts.
    Posts without author or usable time are left out, and copies of a post count once.
    """
    day = 24 * 3600 * 1000
    known = posts.select("id", F.col("user.id").alias("user_id"), time_ms_of(posts).alias("at"), F.col("user.followers_count").alias("value"))
    known = known.filter("user_id IS NOT NULL AND at IS NOT NULL").dropDuplicates(["id"])
    ago = F.explode(F.array(F.lit(0), F.lit(days * day))).alias("ago")
    moments = known.select("user_id", "id", "at", ago).withColumn("at", F.col("at") - F.col("ago"))
    found = value_as_of(known.withColumnRenamed("id", "tie"), moments, "user_id", day)
    now, before = (F.max(F.when(F.col("ago") == ms, F.col("value"))).alias(name) for ms, name in ((0, "followers"), (days * day, "followers_week_before")))
    rows = found.groupBy("id", "user_id").agg(F.timestamp_millis(F.max("at")).alias("time"), now, before)
    return rows.withColumn("gained", F.col("followers") - F.col("followers_week_before"))


def run_author_growth(spark, data_dir):
    return author_growth(_raw(spark, data_dir))


AUTHOR_GROWTH_SQL = f"""
WITH p AS (SELECT DISTINCT ON (id) id, user.id AS user_id, user.followers_count AS f, ({_MS_SQL}) AS ms FROM raw_posts),
q AS (SELECT * FROM p WHERE user_id IS NOT NULL AND ms BETWEEN -62135596800000 AND 253402300799999),
k AS (SELECT user_id, ms, arg_max(f, id) AS f FROM q WHERE f IS NOT NULL GROUP BY ALL),
n AS (SELECT q.*, k.f AS followers FROM q ASOF LEFT JOIN k ON q.user_id = k.user_id AND q.ms >= k.ms),
b AS (SELECT n.*, k.f AS before FROM n ASOF LEFT JOIN k ON n.user_id = k.user_id AND n.ms - 604800000 >= k.ms)
SELECT id, user_id, make_timestamp(ms * 1000) AS time, followers, before AS followers_week_before, followers - before AS gained FROM b
"""
