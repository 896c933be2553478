"""What birders report together, how often over the years, and where: jobs on checklists and maps."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import parse_date
from tessera.plans.sightings import _CURRENT_SQL, _DATE_SQL, current_records
from tessera.session import fresh_path, shared_dir
from tessera.sources.files import load_table, write_parquet

MAX_ZOOM = 12

#: Latitude of the upper edge of square web maps.
MAP_EDGE = 85.0511


def species_seen_together(current: DataFrame, least_share: float = 0.02, least_checklists: int = 5) -> DataFrame:
    """Species often reported on the same checklist: ``given, then_species, checklists, confidence, lift``.

    Sets of two or more species count if ``least_checklists`` and the share
    ``least_share`` of all checklists hold them whole. Each member of a set gives a row:
    of the checklists that hold the ``given`` others, the share ``confidence`` holds it
    too, ``lift`` times as many as among all checklists.
    """
    lists = current.groupBy("sampling_event_identifier").agg(F.collect_set("common_name").alias("items")).select("items")
    path = fresh_path(current.sparkSession, "checklists")
    lists.write.parquet(path)
    lists = current.sparkSession.read.parquet(path)
    total = lists.count()
    least = max(least_checklists, -(-total * round(least_share * 10**6) // 10**6))
    # Half a checklist less keeps rounding from raising the limit by one.
    sets = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(lists).freqItemsets
    sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("checklists")).filter(F.col("checklists") >= least).checkpoint()
    rules = sets.filter(F.size("items") > 1).select("items", "checklists", F.explode("items").alias("then_species"))
    rules = rules.withColumn("given", F.array_remove("items", F.col("then_species")))
    rules = rules.join(sets.select(F.col("items").alias("given"), F.col("checklists").alias("with_given")), "given")
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("then_species"), F.col("checklists").alias("with_species"))
    confidence = F.col("checklists") / F.col("with_given")
    return rules.join(single, "then_species").select(
        "given", "then_species", "checklists", confidence.alias("confidence"), (confidence / (F.col("with_species") / F.lit(total))).alias("lift"))


def species_trend(current: DataFrame) -> DataFrame:
    """The yearly change in the share of checklists that report a species: ``common_name, years_seen, change_per_year``.

    The change is the slope of a straight line through the shares of all years
    that have checklists, 0 where none reports the species; null if there is only one year.
    """
    year = F.year(parse_date("observation_date"))
    rows = current.select("common_name", "sampling_event_identifier", year.alias("year")).filter("year IS NOT NULL")
    shared_dir(current.sparkSession)
    # One row for each year of the calendar at most, so storing and broadcasting them stays cheap.
    years = rows.groupBy("year").agg(F.count_distinct("sampling_event_identifier").alias("all")).checkpoint()
    seen = rows.groupBy("common_name", "year").agg(F.count_distinct("sampling_event_identifier").alias("seen")).join(F.broadcast(years), "year")
    # Years without the species have a share of 0, so they only count in the sums over all years.
    sums = years.agg(F.avg("year").alias("middle"), F.sum(F.col("year") * F.col("year")).alias("squares"), F.count("*").alias("n"))
    spread = F.col("squares") - F.col("n") * F.col("middle") * F.col("middle")
    middle, spread, n = sums.select("middle", spread, "n").first()
    slope = F.sum((F.col("year") - F.lit(middle)) * F.col("seen") / F.col("all")) / F.lit(spread) if n > 1 else F.lit(None).cast("double")
    return seen.groupBy("common_name").agg(F.count("*").alias("years_seen"), slope.alias("change_per_year"))


def map_tiles(current: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Sightings and species of each tile of a web map: ``zoom, tile_x, tile_y, sightings, species``.

    Records without a place on the map are left out. Records are counted for each species
    and smallest tile first; the larger tiles sum these up.
    """
    size = 2**max_zoom
    placed = current.filter((F.abs("y") <= MAP_EDGE) & (F.col("x") >= -180) & (F.col("x") < 180))
    angle = F.radians("y")
    x = F.floor(size * ((F.col("x") + 180) / 360)).cast("int")
    y = F.floor(size * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.lit(3.141592653589793)) / 2).cast("int")
    smallest = placed.groupBy(x.alias("x"), y.alias("y"), "common_name").agg(F.count("*").alias("n"))
    zooms = smallest.select(F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"), "*")
    tiles = zooms.groupBy("zoom", F.expr(f"shiftright(x, {max_zoom} - zoom)").alias("tile_x"), F.expr(f"shiftright(y, {max_zoom} - zoom)").alias("tile_y"), "common_name").agg(F.sum("n").alias("n"))
    return tiles.groupBy("zoom", "tile_x", "tile_y").agg(F.sum("n").alias("sightings"), F.count("*").alias("species"))


# ---------------------------------------------------------------------------

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_records(load_table(spark, data_dir, "sightings"))


def run_species_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_seen_together(_current(spark, data_dir))


def run_species_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_trend(_current(spark, data_dir))


def run_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tiles of all current records, stored by zoom."""
    path = fresh_path(spark, "map-tiles")
    write_parquet(map_tiles(_current(spark, data_dir)), path, partition_by=["zoom"])
    return spark.read.parquet(path).select("zoom", "tile_x", "tile_y", "sightings", "species")


SEEN_TOGETHER_SQL = "WITH RECURSIVE " + _CURRENT_SQL + """
, c AS (SELECT DISTINCT sampling_event_identifier AS k, common_name AS s FROM current),
t AS (SELECT count(DISTINCT k) AS n, greatest(5, ceil(count(DISTINCT k) / 50)) AS least FROM c),
o AS (SELECT k, s FROM c QUALIFY count(*) OVER (PARTITION BY s) >= (SELECT least FROM t)),
held AS (
  SELECT [s] AS items, k FROM o
  UNION ALL
  SELECT list_append(items, o.s), k FROM held JOIN o USING (k) WHERE o.s > items[-1]
  QUALIFY count(*) OVER (PARTITION BY list_append(items, o.s)) >= (SELECT least FROM t)),
sets AS (SELECT items, count(*) AS f FROM held GROUP BY items),
r AS (SELECT items, f, unnest(items) AS then_species FROM sets WHERE len(items) > 1)
SELECT g.items AS given, then_species, r.f AS checklists, r.f / g.f AS confidence, (r.f / g.f) / (h.f / (SELECT n FROM t)) AS lift
FROM r JOIN sets g ON g.items = list_filter(r.items, lambda x: x <> then_species) JOIN sets h ON h.items = [then_species]
"""

SPECIES_TREND_SQL = "WITH " + _CURRENT_SQL + f"""
, c AS (SELECT common_name, sampling_event_identifier AS k, year({_DATE_SQL.format(c='observation_date')}) AS y FROM current),
d AS (FROM c WHERE y IS NOT NULL),
years AS (SELECT y, count(DISTINCT k) AS n FROM d GROUP BY y),
seen AS (SELECT common_name, y, count(DISTINCT k) AS f FROM d GROUP BY ALL),
rates AS (SELECT s.common_name, y, coalesce(f, 0) / n AS rate FROM (SELECT DISTINCT common_name FROM d) s CROSS JOIN years LEFT JOIN seen USING (common_name, y))
SELECT common_name, count(*) FILTER (rate > 0) AS years_seen, regr_slope(rate, y) AS change_per_year FROM rates GROUP BY common_name
"""

MAP_TILES_SQL = "WITH " + _CURRENT_SQL + """
, p AS (SELECT common_name, x, radians(y) AS f FROM current WHERE x >= -180 AND x < 180 AND abs(y) <= 85.0511 AND NOT isnan(x) AND NOT isnan(y)),
z AS (SELECT unnest(range(0, 13)) AS zoom)
SELECT zoom::INT AS zoom, floor(2 ** zoom * (x + 180) / 360)::INT AS tile_x, floor(2 ** zoom * (1 - ln(tan(f) + 1 / cos(f)) / pi()) / 2)::INT AS tile_y,
    count(*) AS sightings, count(DISTINCT common_name) AS species FROM p CROSS JOIN z GROUP BY ALL
"""
