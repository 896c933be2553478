"""Geotagged keyword posts joined to county polygons.

Posts carry ``Longitude`` and ``Latitude`` as text and ``Text`` as
comma-separated keywords. The county of a post comes from the grid spatial
join (boundary included, even-odd rule over all rings), so a post on an edge
shared by two counties belongs to both and a post in none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geometry import RINGS_TYPE, coordinate
from tessera.functions.numeric import ratio
from tessera.functions.text import keywords
from tessera.functions.time import parse_date
from tessera.operators.relational import count_by, share_by, top_k, top_k_per_group
from tessera.operators.spatial import points_without_zone, spatial_join
from tessera.operators.nearest import nearest_zone
from tessera.operators.spatial_sql import point_in_zone_sql
from tessera.plans.zones import read_zone_shapefile
from tessera.session import fresh_path
from tessera.sources.files import load_table, read_points, write_parquet

GEO_POST_SCHEMA = "id bigint, Timestamp string, Text string, Longitude string, Latitude string"
DEFAULT_KEYWORD = "concert"


def posts_in_counties(geo: DataFrame, counties: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Every (post, containing county) pair: ``id, GEOID``."""
    pts = geo.select("id", "Longitude", "Latitude")
    z = counties.select("GEOID", "geometry")
    return spatial_join(pts, z, x="Longitude", y="Latitude", cell_size=cell_size).select("id", "GEOID")


def count_posts_by_county(geo: DataFrame, counties: DataFrame, key: str = "NAME") -> DataFrame:
    """Matched (post, county) pairs per county ``key``; by ``NAME`` same-named counties merge."""
    pts = geo.select("Longitude", "Latitude")
    j = spatial_join(pts, counties.select(key, "geometry"), x="Longitude", y="Latitude")
    return count_by(j, key, "count")


def count_posts_by_county_id(geo: DataFrame, counties: DataFrame) -> DataFrame:
    """``GEOID, NAME, count``: counties kept apart by id."""
    pts = geo.select("Longitude", "Latitude")
    j = spatial_join(pts, counties.select("GEOID", "NAME", "geometry"), x="Longitude", y="Latitude")
    return j.groupBy("GEOID", "NAME").agg(F.count(F.lit(1)).alias("count"))


def geotag_posts(geo: DataFrame, counties: DataFrame) -> DataFrame:
    """``CountyID, keywords, Timestamp``: one row per (post, containing county)."""
    pts = geo.select("Timestamp", "Text", "Longitude", "Latitude")
    z = counties.select(F.col("GEOID").alias("CountyID"), "geometry")
    j = spatial_join(pts, z, x="Longitude", y="Latitude")
    return j.select("CountyID", keywords(F.col("Text")).alias("keywords"), "Timestamp")


def read_geo_posts(spark: SparkSession, path: str, escaped: bool = True) -> DataFrame:
    """A headed TSV of geotagged posts with all-text columns and a ``point``.

    By default line breaks and nulls are escaped, as ``write_csv`` does it.
    """
    return read_points(spark, path, "Longitude", "Latitude", schema=GEO_POST_SCHEMA, escaped=escaped)


def run_geotag_posts(spark: SparkSession, tsv_path: str, counties: DataFrame, out: str) -> DataFrame:
    """Read the TSV, tag each post with its county, store the result as Parquet and return it."""
    write_parquet(geotag_posts(read_geo_posts(spark, tsv_path), counties), out)
    return spark.read.parquet(out)


def has_keyword(keyword: str):
    return F.array_contains(F.col("keywords"), F.lit(keyword))


def keyword_count_by_county(converted: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``CountyID, count`` of converted posts whose keywords include ``keyword`` exactly."""
    return count_by(converted.filter(has_keyword(keyword)), "CountyID", "count")


def keyword_share(converted: DataFrame, keyword: str, keep_unmatched: bool) -> DataFrame:
    """Matching rows, all rows and their ratio per county, in one aggregate."""
    cond = F.coalesce(has_keyword(keyword), F.lit(False))
    return share_by(converted, "CountyID", cond, keep_unmatched=keep_unmatched,
                    part_name="count", total_name="total", ratio_name="keyword_ratio")


def keyword_choropleth(converted: DataFrame, counties: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``CountyID, NAME, geometry, count, keyword_ratio`` for counties with a match."""
    s = keyword_share(converted, keyword, keep_unmatched=False)
    z = counties.select(F.col("GEOID").alias("CountyID"), "NAME", F.col("geometry").cast(RINGS_TYPE))
    return s.join(z, "CountyID", "inner").select("CountyID", "NAME", "geometry", "count", "keyword_ratio")


def keyword_ratio_all_counties(converted: DataFrame, counties: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``CountyID, NAME, total, count, keyword_ratio`` for every county with posts; no match gives null."""
    s = keyword_share(converted, keyword, keep_unmatched=True)
    z = counties.select(F.col("GEOID").alias("CountyID"), "NAME")
    return s.join(z, "CountyID", "left").select("CountyID", "NAME", "total", "count", "keyword_ratio")


def keyword_daily_counts(converted: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``CountyID, day, count`` of matching posts per county and day of their timestamp."""
    day = parse_date(F.substring(F.col("Timestamp"), 1, 10))
    valid = F.try_to_timestamp(F.col("Timestamp"), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    m = converted.filter(has_keyword(keyword) & valid).select("CountyID", day.alias("day"))
    return m.filter(F.col("day").isNotNull()).groupBy("CountyID", "day").agg(F.count(F.lit(1)).alias("count"))


def keyword_share_trend(converted: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Daily keyword share per county: ``CountyID, day, total, count, keyword_ratio``.

    One row per (county, day) with converted posts whose timestamp parses;
    ``count`` is the number of those posts with the keyword (0 when none) and
    ``keyword_ratio`` is ``count / total``. One scan, one shuffle.
    """
    day = parse_date(F.substring(F.col("Timestamp"), 1, 10))
    valid = F.try_to_timestamp(F.col("Timestamp"), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    rows = converted.filter(valid).select("CountyID", day.alias("day"), F.coalesce(has_keyword(keyword), F.lit(False))
                                          .alias("_hit"))
    out = rows.groupBy("CountyID", "day").agg(F.count(F.lit(1)).alias("total"), F.count_if("_hit").alias("count"))
    return out.withColumn("keyword_ratio", ratio(F.col("count"), F.col("total")))


def top_keywords_by_county(converted: DataFrame, k: int = 3) -> DataFrame:
    """``CountyID, rank, keyword, occurrences, share`` of the k most used keywords per county."""
    occ = converted.select("CountyID", F.explode("keywords").alias("keyword")).filter(F.col("keyword") != "")
    per = occ.groupBy("CountyID", "keyword").agg(F.count(F.lit(1)).alias("occurrences"))
    # Totals from the per-keyword counts reuse their shuffle instead of rereading the posts.
    totals = per.groupBy("CountyID").agg(F.sum("occurrences").alias("_total"))
    ranked = top_k_per_group(per, "CountyID", "keyword", "occurrences", k)
    return ranked.join(totals, "CountyID").select(
        "CountyID", F.col("rank").cast("int").alias("rank"), "keyword", "occurrences",
        ratio(F.col("occurrences"), F.col("_total")).alias("share"),
    )


def geo_keyword_top(geo: DataFrame, k: int = 20) -> DataFrame:
    """``keyword, occurrences`` of the k most used keywords over all posts, placed or not."""
    occ = geo.select(F.explode(keywords(F.col("Text"))).alias("keyword")).filter(F.col("keyword") != "")
    return top_k(occ, "keyword", k, "occurrences")


def post_density(geo: DataFrame, counties: DataFrame) -> DataFrame:
    """``GEOID, NAME, geometry, posts, density`` of every county, those without posts included.

    ``density`` is posts per square kilometre of land, null for a county
    without land. A post on a shared edge counts in each county.
    """
    placed = spatial_join(geo.select("Longitude", "Latitude"), counties.select("GEOID", "geometry"), x="Longitude", y="Latitude")
    rows = counties.join(count_by(placed, "GEOID", "posts"), "GEOID", "left").withColumn("posts", F.coalesce("posts", F.lit(0)))
    return rows.select("GEOID", "NAME", "geometry", "posts", ratio(F.col("posts"), F.col("ALAND") / 1_000_000).alias("density"))


def run_post_density_map(spark: SparkSession, tsv_path: str, shapefile: str, out: str) -> DataFrame:
    """From a TSV of posts and a Shapefile of counties to one Shapefile set with the post density, read back."""
    from tessera.sources.shapefile import read_shapefile, write_shapefile

    points = read_geo_posts(spark, tsv_path).select(F.col("point.x").alias("Longitude"), F.col("point.y").alias("Latitude"))
    result = post_density(points, read_zone_shapefile(spark, shapefile))
    write_shapefile(result, out, single_file=True)
    return read_shapefile(spark, out).select(
        "GEOID", "NAME", "geometry", F.col("posts").cast("bigint"), F.col("density").cast("double"))


def unmatched_geo_posts(geo: DataFrame, counties: DataFrame) -> DataFrame:
    """``id, Longitude, Latitude, reason`` of posts placed in no county."""
    pts = geo.select("id", "Longitude", "Latitude")
    out = points_without_zone(pts, counties.select("geometry"), x="Longitude", y="Latitude")
    return out.select("id", "Longitude", "Latitude", "reason")


def nearest_county(geo: DataFrame, counties: DataFrame) -> DataFrame:
    """``id, GEOID, NAME, distance`` of posts that lie in no county: the nearest one and how far it is, in degrees."""
    outside = points_without_zone(geo.select("id", "Longitude", "Latitude"), counties.select("geometry"), x="Longitude", y="Latitude")
    is_finite = F.abs(coordinate("Longitude")) + F.abs(coordinate("Latitude")) < F.lit(float("inf"))
    outside = outside.filter(is_finite).select("id", "Longitude", "Latitude")
    found = nearest_zone(outside, counties.select("GEOID", "NAME", "geometry"), "Longitude", "Latitude")
    return found.select("id", "GEOID", "NAME", "distance")


# ---------------------------------------------------------------------------

def _geo(spark, data_dir):
    return load_table(spark, data_dir, "geo_posts")


def _counties(spark, data_dir):
    return load_table(spark, data_dir, "counties")


def _converted(spark, data_dir):
    return geotag_posts(_geo(spark, data_dir), _counties(spark, data_dir))


def run_count_posts_by_county(spark, data_dir):
    return count_posts_by_county(_geo(spark, data_dir), _counties(spark, data_dir))


def run_count_posts_by_county_id(spark, data_dir):
    return count_posts_by_county_id(_geo(spark, data_dir), _counties(spark, data_dir))


def run_posts_in_counties(spark, data_dir):
    return posts_in_counties(_geo(spark, data_dir), _counties(spark, data_dir))


def run_keyword_count_by_county(spark, data_dir):
    return keyword_count_by_county(_converted(spark, data_dir))


def run_keyword_ratio_all_counties(spark, data_dir):
    return keyword_ratio_all_counties(_converted(spark, data_dir), _counties(spark, data_dir))


def run_keyword_daily_counts(spark, data_dir):
    return keyword_daily_counts(_converted(spark, data_dir))


def run_keyword_share_trend(spark, data_dir):
    return keyword_share_trend(_converted(spark, data_dir))


def run_top_keywords_by_county(spark, data_dir):
    return top_keywords_by_county(_converted(spark, data_dir))


def run_geo_keyword_top(spark, data_dir):
    return geo_keyword_top(_geo(spark, data_dir))


def run_unmatched_geo_posts(spark, data_dir):
    return unmatched_geo_posts(_geo(spark, data_dir), _counties(spark, data_dir))


def run_keyword_choropleth(spark, data_dir, out: str | None = None):
    """Write the keyword map as one Shapefile set and read it back."""
    from tessera.sources.shapefile import read_shapefile, write_shapefile

    out = out or fresh_path(spark, "keyword-map")
    result = keyword_choropleth(_converted(spark, data_dir), _counties(spark, data_dir))
    write_shapefile(result, out, single_file=True)
    back = read_shapefile(spark, out)
    return back.select(
        "CountyID", "NAME", "geometry", F.col("count").cast("bigint").alias("count"),
        F.col("keyword_ra").cast("double").alias("keyword_ratio"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables ``geo_posts`` and ``counties``.

_GEO_X = "TRY_CAST(trim(Longitude) AS DOUBLE)"
_GEO_Y = "TRY_CAST(trim(Latitude) AS DOUBLE)"
_GEO_PIP = "WITH " + point_in_zone_sql(
    "geo_posts", _GEO_X, _GEO_Y, "counties", ["GEOID", "NAME"],
    {c: c for c in ["id", "Timestamp", "Text", "Longitude", "Latitude"]},
)
_CONVERTED = """, conv AS (SELECT GEOID AS CountyID, string_split(lower(Text), ',') AS keywords, Timestamp FROM pip)
"""

POSTS_IN_COUNTIES_SQL = _GEO_PIP + "SELECT id, GEOID FROM pip"

COUNT_POSTS_BY_COUNTY_SQL = _GEO_PIP + "SELECT NAME, count(*) AS count FROM pip GROUP BY NAME"

COUNT_POSTS_BY_COUNTY_ID_SQL = _GEO_PIP + "SELECT GEOID, NAME, count(*) AS count FROM pip GROUP BY GEOID, NAME"

POST_DENSITY_SQL = _GEO_PIP + """
, n AS (SELECT GEOID, count(*) AS posts FROM pip GROUP BY GEOID)
SELECT c.GEOID, c.NAME, c.geometry, coalesce(posts, 0) AS posts,
       CASE WHEN ALAND <> 0 THEN coalesce(posts, 0) / (ALAND / 1000000) END AS density
FROM counties c LEFT JOIN n ON c.GEOID = n.GEOID
"""

GEOTAG_POSTS_SQL = _GEO_PIP + _CONVERTED + "SELECT CountyID, keywords, Timestamp FROM conv"

KEYWORD_COUNT_BY_COUNTY_SQL = _GEO_PIP + _CONVERTED + """
SELECT CountyID, count(*) AS count FROM conv WHERE list_contains(keywords, 'concert') GROUP BY CountyID
"""

KEYWORD_RATIO_ALL_COUNTIES_SQL = _GEO_PIP + _CONVERTED + """
, s AS (SELECT CountyID, count(*) AS total,
               CASE WHEN count(*) FILTER (WHERE list_contains(keywords, 'concert')) > 0
                    THEN count(*) FILTER (WHERE list_contains(keywords, 'concert')) END AS count
        FROM conv GROUP BY CountyID)
SELECT s.CountyID, c.NAME, s.total, s.count, s.count / s.total AS keyword_ratio
FROM s LEFT JOIN counties c ON c.GEOID = s.CountyID
"""

KEYWORD_DAILY_COUNTS_SQL = _GEO_PIP + _CONVERTED + """
SELECT CountyID, CAST(TRY_STRPTIME(Timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS count
FROM conv WHERE list_contains(keywords, 'concert') AND TRY_STRPTIME(Timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""

TOP_KEYWORDS_BY_COUNTY_SQL = _GEO_PIP + _CONVERTED + """
, occ AS (SELECT CountyID, unnest(keywords) AS keyword FROM conv),
per AS (SELECT CountyID, keyword, count(*) AS n FROM occ WHERE keyword <> '' GROUP BY 1, 2),
tot AS (SELECT CountyID, sum(n) AS t FROM per GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY CountyID ORDER BY n DESC, keyword) AS rk FROM per)
SELECT r.CountyID, CAST(rk AS INTEGER) AS rank, keyword, n AS occurrences, n / t AS share
FROM r JOIN tot ON r.CountyID = tot.CountyID WHERE rk <= 3
"""

GEO_KEYWORD_TOP_SQL = """
WITH occ AS (SELECT unnest(string_split(lower(Text), ',')) AS keyword FROM geo_posts)
SELECT keyword, count(*) AS occurrences FROM occ WHERE keyword <> '' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""

UNMATCHED_GEO_POSTS_SQL = _GEO_PIP + """
SELECT p.id, p.Longitude, p.Latitude,
       CASE WHEN p.px IS NULL OR p.py IS NULL OR NOT isfinite(p.px) OR NOT isfinite(p.py)
            THEN 'bad_coordinates' ELSE 'outside' END AS reason
FROM pts0 p WHERE p.rid NOT IN (SELECT rid FROM pip)
"""

KEYWORD_SHARE_TREND_SQL = _GEO_PIP + _CONVERTED + """
SELECT CountyID, CAST(TRY_STRPTIME(Timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE list_contains(keywords, 'concert')) AS count,
       (count(*) FILTER (WHERE list_contains(keywords, 'concert'))) / count(*) AS keyword_ratio
FROM conv WHERE TRY_STRPTIME(Timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2
"""


def county_signature_keywords(converted: DataFrame, k: int = 5, min_posts: int = 5) -> DataFrame:
    """Keywords used far more in a county than elsewhere: ``CountyID, rank, keyword, posts, concentration, lift``.

    ``converted`` are rows of :func:`geotag_posts`. ``concentration`` is the
    county's part of all rows with the keyword; ``lift`` divides it by the
    county's part of all rows.
    """
    counties = converted.groupBy("CountyID").agg(F.count(F.lit(1)).alias("rows"))
    counties = counties.withColumn("part", F.col("rows") / F.sum("rows").over(Window.partitionBy())).drop("rows")
    used = converted.select("CountyID", F.explode(F.array_distinct("keywords")).alias("keyword")).filter("keyword != ''")
    used = used.groupBy("CountyID", "keyword").agg(F.count(F.lit(1)).alias("posts"))
    everywhere = used.groupBy("keyword").agg(F.sum("posts").alias("total"))
    found = used.filter(F.col("posts") >= min_posts).join(everywhere, "keyword").withColumn("concentration", F.col("posts") / F.col("total"))
    rank = F.row_number().over(Window.partitionBy("CountyID").orderBy(F.desc("concentration"), F.desc("posts"), "keyword"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).join(counties, "CountyID").select(
        "CountyID", "rank", "keyword", "posts", "concentration", (F.col("concentration") / F.col("part")).alias("lift"))


def run_county_signature_keywords(spark, data_dir):
    posts, counties = load_table(spark, data_dir, "geo_posts"), load_table(spark, data_dir, "counties")
    return county_signature_keywords(geotag_posts(posts, counties))


def run_nearest_county(spark, data_dir):
    return nearest_county(_geo(spark, data_dir), _counties(spark, data_dir))
