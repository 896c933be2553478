"""Bird-sighting jobs: preparation with ZIP areas, species shares, totals and quality reports.

Raw sightings come from a CSV export whose headers contain spaces. Preparation
keeps eight columns under Parquet-safe upper-case names and attaches the ZIP
area (``ZIPCode``) that contains the point. Counts stay text in the prepared
table; jobs read them as 64-bit integers, skipping ``X`` (present, not
counted) and anything else that is not a whole number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.geometry import RINGS_TYPE
from tessera.functions.numeric import ratio
from tessera.functions.text import to_long, trim_ws
from tessera.functions.time import parse_date, parse_date_bound
from tessera.operators.relational import share_by, top_k_per_group
from tessera.operators.spatial import points_without_zone, spatial_join, zone_matches
from tessera.operators.spatial_sql import point_in_zone_sql
from tessera.session import fresh_path
from tessera.sources.files import load_table, read_csv, safe_column_names, write_csv, write_parquet

# Column names of the export, in file order.
EXPORT_COLUMNS = [
    "GLOBAL UNIQUE IDENTIFIER", "LAST EDITED DATE", "TAXONOMIC ORDER", "CATEGORY", "COMMON NAME",
    "SCIENTIFIC NAME", "OBSERVATION COUNT", "LOCALITY", "x", "y", "OBSERVATION DATE", "OBSERVER ID",
    "SAMPLING EVENT IDENTIFIER",
]
_EXPORT_TYPES = {
    "LAST EDITED DATE": TimestampType(), "TAXONOMIC ORDER": LongType(), "x": DoubleType(), "y": DoubleType(),
}
EXPORT_SCHEMA = StructType([StructField(c, _EXPORT_TYPES.get(c, StringType())) for c in EXPORT_COLUMNS])

PREPARED_COLUMNS = [
    "x", "y", "GLOBAL_UNIQUE_IDENTIFIER", "CATEGORY", "COMMON_NAME", "SCIENTIFIC_NAME",
    "OBSERVATION_COUNT", "OBSERVATION_DATE",
]
DEFAULT_SPECIES = "Dusky Marsh Sparrow"


def read_export(spark: SparkSession, path: str, escaped: bool = False) -> DataFrame:
    """The headed CSV export with its declared schema (no inference pass).

    ``escaped`` says that line breaks and nulls are escaped, as ``write_csv`` does it.
    """
    return read_csv(spark, path, schema=EXPORT_SCHEMA, escaped=escaped)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Spaces in column names become underscores; names that would collide are rejected."""
    return df.withColumnsRenamed(safe_column_names(df.columns))


def upper_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c if c in ("x", "y") else c.upper() for c in df.columns])


def prepare_sightings(
    raw: DataFrame, zips: DataFrame, cell_size: float | None = None, extra: list[str] | None = None
) -> DataFrame:
    """The eight kept columns plus ``ZIPCode``; one row per (sighting, containing ZIP area).

    ``extra`` names further columns (upper-case, underscores) to keep.
    """
    s = upper_names(sanitize_names(raw)).select(*PREPARED_COLUMNS, *(extra or []))
    z = zips.select(F.col("ZCTA5CE10").alias("ZIPCode"), "geometry")
    return spatial_join(s, z, x="x", y="y", cell_size=cell_size)


def run_prepare_sightings(spark: SparkSession, export_path: str, zips: DataFrame, out: str,
                          escaped: bool = False) -> DataFrame:
    """Read the CSV export, prepare it and store it as Parquet; returns the stored table."""
    write_parquet(prepare_sightings(read_export(spark, export_path, escaped), zips), out)
    return spark.read.parquet(out)


def bird_count(c="OBSERVATION_COUNT"):
    """Observation count as bigint; ``X`` and other non-integers give null."""
    return to_long(trim_ws(F.col(c)))


def unmatched_sightings(raw: DataFrame, zips: DataFrame) -> DataFrame:
    """``GLOBAL_UNIQUE_IDENTIFIER, x, y, reason`` of sightings in no ZIP area."""
    s = upper_names(sanitize_names(raw))
    pts = s.select("GLOBAL_UNIQUE_IDENTIFIER", "x", "y")
    out = points_without_zone(pts, zips.select("geometry"), x="x", y="y")
    reason = F.when(F.col("x").isNull() | F.col("y").isNull(), "no_coordinates").otherwise(F.lit("outside"))
    return out.select("GLOBAL_UNIQUE_IDENTIFIER", "x", "y", reason.alias("reason"))


def current_records(raw: DataFrame) -> DataFrame:
    """The latest edit of each observation id, all columns kept.

    Each task passes on one row of an id, however many copies it has, and only the
    columns that are used later. An id without any edit date has nulls elsewhere.
    """
    edits = Window.partitionBy("global_unique_identifier").orderBy(F.col("last_edited_date").desc())
    latest = raw.withColumn("_edit", F.row_number().over(edits)).filter("_edit = 1")
    dated = F.col("last_edited_date").isNotNull()
    return latest.select(*[F.col(c) if c == "global_unique_identifier" else F.when(dated, F.col(c)).alias(c) for c in raw.columns])


def sightings_validation(raw: DataFrame) -> DataFrame:
    """One row per problem: ``GLOBAL_UNIQUE_IDENTIFIER, LAST_EDITED_DATE, problem``."""
    cnt = F.col("observation_count")
    date_ok = parse_date(F.col("observation_date")).isNotNull()
    problems = F.array(
        F.when(cnt.isNotNull() & (cnt != "X") & bird_count("observation_count").isNull(), F.lit("count_not_integer")),
        F.when(cnt.isNull(), F.lit("count_missing")),
        F.when(~date_ok, F.lit("date_invalid")),
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("no_coordinates")),
        F.when((F.col("x") == 0) & (F.col("y") == 0), F.lit("zero_coordinates")),
    )
    return raw.select(
        F.col("global_unique_identifier").alias("GLOBAL_UNIQUE_IDENTIFIER"),
        F.col("last_edited_date").alias("LAST_EDITED_DATE"),
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    )


def species_ratio_by_zip(prepared: DataFrame, zips: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """``ZIPCode, geometry, ratio``: the species' share of counted birds for every prepared ZIP code."""
    s = share_by(prepared, "ZIPCode", F.col("COMMON_NAME") == F.lit(species), weight=bird_count(),
                 keep_unmatched=True, part_name="species_obs", total_name="total_obs", ratio_name="ratio")
    z = zips.select(F.col("ZCTA5CE10").alias("ZIPCode"), F.col("geometry").cast(RINGS_TYPE))
    return s.join(z, "ZIPCode", "inner").select("ZIPCode", "geometry", "ratio")


# Spark SQL for the species share per ZIP code over views ``prepared`` and
# ``zips``; the species is the named parameter ``:species``, bound as a value.
SPECIES_SHARE_BY_ZIP_SPARK_SQL = r"""
WITH counted AS (
  SELECT ZIPCode, COMMON_NAME,
         CASE WHEN btrim(OBSERVATION_COUNT, ' \t\n\r\f\u000B') RLIKE '^[+-]?[0-9]+$'
              THEN try_cast(btrim(OBSERVATION_COUNT, ' \t\n\r\f\u000B') AS BIGINT) END AS n
  FROM prepared
), shares AS (
  SELECT ZIPCode, sum(CASE WHEN COMMON_NAME = :species THEN n END) AS species_obs, sum(n) AS total_obs
  FROM counted GROUP BY ZIPCode
)
SELECT s.ZIPCode, z.geometry, try_divide(CAST(s.species_obs AS DOUBLE), CAST(s.total_obs AS DOUBLE)) AS ratio
FROM shares s JOIN zips z ON s.ZIPCode = z.ZCTA5CE10
"""


def species_ratio_by_zip_sql(prepared: DataFrame, zips: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """``species_ratio_by_zip`` written as SQL over views, with the species bound as a parameter.

    Any text is safe as a species name (an apostrophe is ordinary text),
    because it never becomes part of the query text.
    """
    from tessera.operators.relational import sql_over_views

    return sql_over_views(prepared.sparkSession, SPECIES_SHARE_BY_ZIP_SPARK_SQL, {"species": species},
                          prepared=prepared, zips=zips.select("ZCTA5CE10", F.col("geometry").cast(RINGS_TYPE)))


def species_ratio_by_county(raw: DataFrame, counties: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """``GEOID, NAME, total_obs, species_obs, ratio`` with the county layer."""
    pts = raw.select("x", "y", "common_name", "observation_count")
    j = spatial_join(pts, counties.select("GEOID", "NAME", "geometry"), x="x", y="y")
    s = share_by(j, ["GEOID", "NAME"], F.col("common_name") == F.lit(species), weight=bird_count("observation_count"),
                 keep_unmatched=True, part_name="species_obs", total_name="total_obs", ratio_name="ratio")
    return s.select("GEOID", "NAME", "total_obs", "species_obs", "ratio")


def species_ratio_by_county_map(raw: DataFrame, counties: DataFrame, species: str = DEFAULT_SPECIES) -> DataFrame:
    """``GEOID, NAME, geometry, ratio``: the county species share with the county shape, for a map."""
    s = species_ratio_by_county(raw, counties, species)
    z = counties.select("GEOID", F.col("geometry").cast(RINGS_TYPE))
    return s.join(z, "GEOID", "inner").select("GEOID", "NAME", "geometry", "ratio")


def species_name_sample(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The first n distinct species names in code-point order."""
    names = prepared.select("COMMON_NAME").filter(F.col("COMMON_NAME").isNotNull()).distinct()
    return names.orderBy("COMMON_NAME").limit(n)


def species_totals_in_dates(prepared: DataFrame, start: str = "01/01/2010", end: str = "12/31/2014") -> DataFrame:
    """``COMMON_NAME, num_observations`` between two ``MM/dd/yyyy`` dates, both included."""
    lo, hi = parse_date_bound(start), parse_date_bound(end)
    d = parse_date(F.col("OBSERVATION_DATE"))
    rows = prepared.filter(d.between(F.lit(lo), F.lit(hi)))
    return rows.groupBy("COMMON_NAME").agg(F.sum(bird_count()).alias("num_observations"))


def species_totals_by_year(prepared: DataFrame) -> DataFrame:
    """``COMMON_NAME, year, num_observations``."""
    d = parse_date(F.col("OBSERVATION_DATE"))
    rows = prepared.select("COMMON_NAME", F.year(d).alias("year"), bird_count().alias("n")).filter("year IS NOT NULL")
    return rows.groupBy("COMMON_NAME", "year").agg(F.sum("n").alias("num_observations"))


def species_monthly_totals(prepared: DataFrame) -> DataFrame:
    """``COMMON_NAME, month, birds, rows`` with ``month`` the first day of the month."""
    d = parse_date(F.col("OBSERVATION_DATE"))
    rows = prepared.select("COMMON_NAME", F.trunc(d, "month").alias("month"), bird_count().alias("n"))
    rows = rows.filter(F.col("month").isNotNull())
    return rows.groupBy("COMMON_NAME", "month").agg(F.sum("n").alias("birds"), F.count(F.lit(1)).alias("rows"))


def species_first_last_seen(prepared: DataFrame) -> DataFrame:
    """``ZIPCode, COMMON_NAME, first_seen, last_seen, days`` over valid dates."""
    d = parse_date(F.col("OBSERVATION_DATE"))
    rows = prepared.select("ZIPCode", "COMMON_NAME", d.alias("d")).filter(F.col("d").isNotNull())
    return rows.groupBy("ZIPCode", "COMMON_NAME").agg(
        F.min("d").alias("first_seen"), F.max("d").alias("last_seen"), F.count_distinct("d").alias("days")
    )


def species_richness_by_zip(prepared: DataFrame) -> DataFrame:
    """``ZIPCode, species, rows``: distinct names of category 'species' per ZIP code."""
    name = F.when(F.col("CATEGORY") == "species", F.col("COMMON_NAME"))
    return prepared.groupBy("ZIPCode").agg(F.count_distinct(name).alias("species"), F.count(F.lit(1)).alias("rows"))


def approx_species_richness_by_zip(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``ZIPCode, species_estimate, rows`` with HyperLogLog++ distinct counts."""
    name = F.when(F.col("CATEGORY") == "species", F.col("COMMON_NAME"))
    return prepared.groupBy("ZIPCode").agg(
        F.approx_count_distinct(name, rsd).alias("species_estimate"), F.count(F.lit(1)).alias("rows")
    )


def top_species_per_zip(prepared: DataFrame, k: int = 3) -> DataFrame:
    """``ZIPCode, rank, COMMON_NAME, birds, share`` for the k species with most birds per ZIP code."""
    per = prepared.groupBy("ZIPCode", "COMMON_NAME").agg(F.sum(bird_count()).alias("birds"))
    per = per.filter(F.col("birds").isNotNull())
    totals = per.groupBy("ZIPCode").agg(F.sum("birds").alias("_total"))
    ranked = top_k_per_group(per, "ZIPCode", "COMMON_NAME", "birds", k)
    return ranked.join(totals, "ZIPCode").select(
        "ZIPCode", F.col("rank").cast("int").alias("rank"), "COMMON_NAME", "birds",
        ratio(F.col("birds"), F.col("_total")).alias("share"),
    )


def checklist_summary(current: DataFrame) -> DataFrame:
    """Per checklist: ``SAMPLING_EVENT_IDENTIFIER, rows, species, birds, uncounted, observers``."""
    name = F.when(F.col("category") == "species", F.col("common_name"))
    return current.groupBy(F.col("sampling_event_identifier").alias("SAMPLING_EVENT_IDENTIFIER")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(name).alias("species"),
        F.sum(bird_count("observation_count")).alias("birds"),
        F.count_if(F.col("observation_count") == "X").alias("uncounted"),
        F.count_distinct("observer_id").alias("observers"),
    )


SPECIES_SHARE_BY_YEAR_SPARK_SQL = """
SELECT year(day) AS year, sum(birds) AS total_obs, sum(birds) FILTER (WHERE common_name = :species) AS species_obs,
  try_divide(CAST(sum(birds) FILTER (WHERE common_name = :species) AS DOUBLE), sum(birds)) AS ratio
FROM counted WHERE day IS NOT NULL GROUP BY year(day)
"""


def species_share_by_year(raw: DataFrame, species: str = "Belcourt's Dove") -> DataFrame:
    """One species' share of all counted birds per year: ``year, total_obs, species_obs, ratio``.

    An analyst's SQL text over a named table, with the species bound as a value.
    """
    from tessera.operators.relational import sql_over_views

    counted = raw.select("common_name", parse_date("observation_date").alias("day"), bird_count("observation_count").alias("birds"))
    return sql_over_views(raw.sparkSession, SPECIES_SHARE_BY_YEAR_SPARK_SQL, {"species": species}, counted=counted)


def species_reporting_rate(current: DataFrame) -> DataFrame:
    """The share of a month's checklists that report a species, all years together:
    ``common_name, month, reported, checklists, rate``."""
    rows = current.select("common_name", "sampling_event_identifier", F.month(parse_date("observation_date")).alias("month"))
    rows = rows.filter("month IS NOT NULL")
    months = rows.groupBy("month").agg(F.count_distinct("sampling_event_identifier").alias("checklists"))
    species = rows.groupBy("common_name", "month").agg(F.count_distinct("sampling_event_identifier").alias("reported"))
    return species.join(months, "month").select(
        "common_name", "month", "reported", "checklists", ratio(F.col("reported"), F.col("checklists")).alias("rate"))


def sighting_corrections(raw: DataFrame) -> DataFrame:
    """What each later version of an observation changed: ``global_unique_identifier, last_edited_date,
    previous_edited_date, changed, old_count, new_count``."""
    compared = [c for c in raw.columns if c not in ("global_unique_identifier", "last_edited_date")]
    versions = raw.dropDuplicates(["global_unique_identifier", "last_edited_date"]).select(
        "global_unique_identifier", "last_edited_date", F.struct(*compared).alias("now"))
    in_order = Window.partitionBy("global_unique_identifier").orderBy("last_edited_date")
    versions = versions.withColumns({"previous_edited_date": F.lag("last_edited_date").over(in_order), "old": F.lag("now").over(in_order)})
    changed = F.array_compact(F.array(*(F.when(~F.col("now")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in compared)))
    return versions.filter("previous_edited_date IS NOT NULL").select(
        "global_unique_identifier", "last_edited_date", "previous_edited_date", changed.alias("changed"),
        F.col("old.observation_count").alias("old_count"), F.col("now.observation_count").alias("new_count"))


def top_observers(raw: DataFrame, k: int = 10) -> DataFrame:
    """``OBSERVER_ID, checklists, records`` of the k observers with most distinct checklists."""
    out = raw.groupBy(F.col("observer_id").alias("OBSERVER_ID")).agg(
        F.count_distinct("sampling_event_identifier").alias("checklists"),
        F.count_distinct("global_unique_identifier").alias("records"),
    )
    return out.orderBy(F.desc("checklists"), F.desc("records"), "OBSERVER_ID").limit(k)


def category_shares(current: DataFrame) -> DataFrame:
    """``CATEGORY, records, birds, record_share`` over current records."""
    per = current.groupBy(F.col("category").alias("CATEGORY")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(bird_count("observation_count")).alias("birds")
    )
    # A handful of categories, so the grand total is a window over the small result.
    return per.withColumn("record_share", ratio(F.col("records"), F.sum("records").over(Window.partitionBy())))


def zone_edge_sightings(raw: DataFrame, zips: DataFrame) -> DataFrame:
    """``GLOBAL_UNIQUE_IDENTIFIER, x, y, zips`` of sightings in two or more ZIP areas.

    Each sighting row gets the array of areas holding it in one pass, so
    repeated rows stay repeated and nothing is grouped.
    """
    pts = raw.select(F.col("global_unique_identifier").alias("GLOBAL_UNIQUE_IDENTIFIER"), "x", "y")
    m = zone_matches(pts, zips.select(F.col("ZCTA5CE10").alias("_zip"), "geometry"), x="x", y="y", name="_m")
    m = m.filter(F.size("_m") >= 2)
    return m.select("GLOBAL_UNIQUE_IDENTIFIER", "x", "y",
                    F.sort_array(F.transform("_m", lambda z: z["_zip"])).alias("zips"))


# ---------------------------------------------------------------------------

def _raw(spark, data_dir):
    return load_table(spark, data_dir, "sightings")


def _zips(spark, data_dir):
    return load_table(spark, data_dir, "zip_areas")


def _prepared(spark, data_dir):
    return prepare_sightings(_raw(spark, data_dir), _zips(spark, data_dir))


def run_species_name_sample(spark, data_dir):
    return species_name_sample(_prepared(spark, data_dir))


def run_species_totals_by_year(spark, data_dir):
    return species_totals_by_year(_prepared(spark, data_dir))


def run_species_monthly_totals(spark, data_dir):
    return species_monthly_totals(_prepared(spark, data_dir))


def run_species_first_last_seen(spark, data_dir):
    return species_first_last_seen(_prepared(spark, data_dir))


def run_species_richness_by_zip(spark, data_dir):
    return species_richness_by_zip(_prepared(spark, data_dir))


def run_approx_species_richness_by_zip(spark, data_dir):
    return approx_species_richness_by_zip(_prepared(spark, data_dir))


def run_top_species_per_zip(spark, data_dir):
    return top_species_per_zip(_prepared(spark, data_dir))


def run_species_ratio_by_county(spark, data_dir):
    return species_ratio_by_county(_raw(spark, data_dir), load_table(spark, data_dir, "counties"))


def run_species_ratio_by_county_map(spark, data_dir, species: str = DEFAULT_SPECIES, out: str | None = None):
    """Write the county species map as one Shapefile set and read it back."""
    from tessera.sources.shapefile import read_shapefile, write_shapefile

    out = out or fresh_path(spark, "species-county-map")
    counties = load_table(spark, data_dir, "counties")
    write_shapefile(species_ratio_by_county_map(_raw(spark, data_dir), counties, species), out, single_file=True)
    return read_shapefile(spark, out).select("GEOID", "NAME", "geometry", F.col("ratio").cast("double").alias("ratio"))


def run_unmatched_sightings(spark, data_dir):
    return unmatched_sightings(_raw(spark, data_dir), _zips(spark, data_dir))


def run_current_records(spark, data_dir):
    return current_records(_raw(spark, data_dir))


def run_checklist_summary(spark, data_dir):
    return checklist_summary(current_records(_raw(spark, data_dir)))


def run_category_shares(spark, data_dir):
    return category_shares(current_records(_raw(spark, data_dir)))


def run_top_observers(spark, data_dir):
    return top_observers(_raw(spark, data_dir))


def run_zone_edge_sightings(spark, data_dir):
    return zone_edge_sightings(_raw(spark, data_dir), _zips(spark, data_dir))


def run_sightings_validation(spark, data_dir, quarantine_out: str | None = None):
    """Write flagged rows to a quarantine folder and read them back."""
    quarantine_out = quarantine_out or fresh_path(spark, "sightings-quarantine")
    write_parquet(sightings_validation(_raw(spark, data_dir)), quarantine_out)
    return spark.read.parquet(quarantine_out)


def run_species_totals_in_dates(spark, data_dir, start="01/01/2010", end="12/31/2014", out: str | None = None,
                                mode: str = "errorifexists"):
    """Write the totals as one headed CSV file and read it back."""
    out = out or fresh_path(spark, "species-totals")
    write_csv(species_totals_in_dates(_prepared(spark, data_dir), start, end), out, single_file=True, mode=mode)
    return read_csv(spark, out, schema="COMMON_NAME string, num_observations bigint")


def run_species_ratio_by_zip(spark, data_dir, species: str = DEFAULT_SPECIES, out: str | None = None):
    """Write the species map as one Shapefile set and read it back."""
    from tessera.sources.shapefile import read_shapefile, write_shapefile

    out = out or fresh_path(spark, "species-map")
    zips = _zips(spark, data_dir)
    write_shapefile(species_ratio_by_zip(_prepared(spark, data_dir), zips, species), out, single_file=True)
    return read_shapefile(spark, out).select("ZIPCode", "geometry", F.col("ratio").cast("double").alias("ratio"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over tables ``sightings`` and ``zip_areas`` (and
# ``counties``), stating what each job returns.

_COUNT_SQL = r"""CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
  THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS BIGINT) END"""
_DATE_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) END"""

_CURRENT_SQL = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY global_unique_identifier ORDER BY last_edited_date DESC) AS rn
    FROM sightings) WHERE rn = 1
)
"""

SIGHTINGS_CURRENT_RECORDS_SQL = "WITH " + _CURRENT_SQL + "SELECT * FROM current"

SIGHTINGS_VALIDATION_SQL = f"""
WITH s AS (SELECT global_unique_identifier AS g, last_edited_date AS l, observation_count AS c,
                  {_COUNT_SQL.format(c='observation_count')} AS n,
                  {_DATE_SQL.format(c='observation_date')} AS d, x, y FROM sightings)
SELECT g AS GLOBAL_UNIQUE_IDENTIFIER, l AS LAST_EDITED_DATE, 'count_not_integer' AS problem FROM s
  WHERE c IS NOT NULL AND c <> 'X' AND n IS NULL
UNION ALL SELECT g, l, 'count_missing' FROM s WHERE c IS NULL
UNION ALL SELECT g, l, 'date_invalid' FROM s WHERE d IS NULL
UNION ALL SELECT g, l, 'no_coordinates' FROM s WHERE x IS NULL OR y IS NULL
UNION ALL SELECT g, l, 'zero_coordinates' FROM s WHERE x = 0 AND y = 0
"""

CHECKLIST_SUMMARY_SQL = "WITH " + _CURRENT_SQL + f"""
SELECT sampling_event_identifier AS SAMPLING_EVENT_IDENTIFIER, count(*) AS rows,
       count(DISTINCT CASE WHEN category = 'species' THEN common_name END) AS species,
       CAST(sum({_COUNT_SQL.format(c='observation_count')}) AS BIGINT) AS birds,
       count(*) FILTER (WHERE observation_count = 'X') AS uncounted,
       count(DISTINCT observer_id) AS observers
FROM current GROUP BY 1
"""

TOP_OBSERVERS_SQL = """
SELECT observer_id AS OBSERVER_ID, count(DISTINCT sampling_event_identifier) AS checklists,
       count(DISTINCT global_unique_identifier) AS records
FROM sightings GROUP BY 1 ORDER BY checklists DESC, records DESC, OBSERVER_ID LIMIT 10
"""

CATEGORY_SHARES_SQL = "WITH " + _CURRENT_SQL + f"""
SELECT category AS CATEGORY, count(*) AS records,
       CAST(sum({_COUNT_SQL.format(c='observation_count')}) AS BIGINT) AS birds,
       count(*) / (SELECT count(*) FROM current) AS record_share
FROM current GROUP BY 1
"""


_SIGHTING_CARRY = {"sx": "x", "sy": "y", **{c: c for c in [
    "global_unique_identifier", "last_edited_date", "category", "common_name", "scientific_name",
    "observation_count", "observation_date"]}}
_PREPARED = "WITH " + point_in_zone_sql("sightings", "x", "y", "zip_areas", ["ZCTA5CE10"], _SIGHTING_CARRY) + """
, prepared AS (
  SELECT sx AS x, sy AS y, global_unique_identifier AS GLOBAL_UNIQUE_IDENTIFIER, category AS CATEGORY,
         common_name AS COMMON_NAME, scientific_name AS SCIENTIFIC_NAME, observation_count AS OBSERVATION_COUNT,
         observation_date AS OBSERVATION_DATE, ZCTA5CE10 AS ZIPCode
  FROM pip
)
"""
_N = _COUNT_SQL.format(c="OBSERVATION_COUNT")
_D = _DATE_SQL.format(c="OBSERVATION_DATE")

PREPARE_SIGHTINGS_SQL = _PREPARED + "SELECT * FROM prepared"

SPECIES_NAME_SAMPLE_SQL = _PREPARED + """
SELECT DISTINCT COMMON_NAME FROM prepared WHERE COMMON_NAME IS NOT NULL ORDER BY COMMON_NAME LIMIT 20
"""

SPECIES_TOTALS_IN_DATES_SQL = _PREPARED + f"""
SELECT COMMON_NAME, CAST(sum({_N}) AS BIGINT) AS num_observations FROM prepared
WHERE {_D} BETWEEN DATE '2010-01-01' AND DATE '2014-12-31' GROUP BY 1
"""

SPECIES_TOTALS_BY_YEAR_SQL = _PREPARED + f"""
SELECT COMMON_NAME, CAST(year({_D}) AS INTEGER) AS year, CAST(sum({_N}) AS BIGINT) AS num_observations
FROM prepared WHERE {_D} IS NOT NULL GROUP BY 1, 2
"""

SPECIES_MONTHLY_TOTALS_SQL = _PREPARED + f"""
SELECT COMMON_NAME, CAST(date_trunc('month', {_D}) AS DATE) AS month, CAST(sum({_N}) AS BIGINT) AS birds,
       count(*) AS rows
FROM prepared WHERE {_D} IS NOT NULL GROUP BY 1, 2
"""

SPECIES_FIRST_LAST_SEEN_SQL = _PREPARED + f"""
SELECT ZIPCode, COMMON_NAME, min({_D}) AS first_seen, max({_D}) AS last_seen, count(DISTINCT {_D}) AS days
FROM prepared WHERE {_D} IS NOT NULL GROUP BY 1, 2
"""

SPECIES_RICHNESS_BY_ZIP_SQL = _PREPARED + """
SELECT ZIPCode, count(DISTINCT CASE WHEN CATEGORY = 'species' THEN COMMON_NAME END) AS species, count(*) AS rows
FROM prepared GROUP BY 1
"""

TOP_SPECIES_PER_ZIP_SQL = _PREPARED + f"""
, per AS (SELECT ZIPCode, COMMON_NAME, CAST(sum({_N}) AS BIGINT) AS birds FROM prepared GROUP BY 1, 2),
p2 AS (SELECT * FROM per WHERE birds IS NOT NULL),
tot AS (SELECT ZIPCode, sum(birds) AS t FROM p2 GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY ZIPCode ORDER BY birds DESC, COMMON_NAME) AS rk FROM p2)
SELECT r.ZIPCode, CAST(rk AS INTEGER) AS rank, COMMON_NAME, birds, birds / t AS share
FROM r JOIN tot ON r.ZIPCode = tot.ZIPCode WHERE rk <= 3
"""

UNMATCHED_SIGHTINGS_SQL = _PREPARED + """
SELECT p.global_unique_identifier AS GLOBAL_UNIQUE_IDENTIFIER, p.sx AS x, p.sy AS y,
       CASE WHEN p.px IS NULL OR p.py IS NULL THEN 'no_coordinates' ELSE 'outside' END AS reason
FROM pts0 p WHERE p.rid NOT IN (SELECT rid FROM pip)
"""

ZONE_EDGE_SIGHTINGS_SQL = _PREPARED + """
SELECT any_value(global_unique_identifier) AS GLOBAL_UNIQUE_IDENTIFIER, any_value(sx) AS x, any_value(sy) AS y,
       list_sort(list(ZCTA5CE10)) AS zips
FROM pip GROUP BY rid HAVING count(*) >= 2
"""

SPECIES_RATIO_BY_COUNTY_SQL = "WITH " + point_in_zone_sql(
    "sightings", "x", "y", "counties", ["GEOID", "NAME"], {"common_name": "common_name",
                                                          "observation_count": "observation_count"}
) + f"""
SELECT GEOID, NAME, CAST(sum({_COUNT_SQL.format(c='observation_count')}) AS BIGINT) AS total_obs,
       CAST(sum(CASE WHEN common_name = 'Dusky Marsh Sparrow' THEN {_COUNT_SQL.format(c='observation_count')} END)
            AS BIGINT) AS species_obs,
       CASE WHEN sum({_COUNT_SQL.format(c='observation_count')}) <> 0 THEN
         sum(CASE WHEN common_name = 'Dusky Marsh Sparrow' THEN {_COUNT_SQL.format(c='observation_count')} END)
         / sum({_COUNT_SQL.format(c='observation_count')}) END AS ratio
FROM pip GROUP BY GEOID, NAME
"""


def run_species_share_by_year(spark, data_dir):
    return species_share_by_year(load_table(spark, data_dir, "sightings"))


def run_species_reporting_rate(spark, data_dir):
    return species_reporting_rate(current_records(load_table(spark, data_dir, "sightings")))


def run_sighting_corrections(spark, data_dir):
    return sighting_corrections(load_table(spark, data_dir, "sightings"))
