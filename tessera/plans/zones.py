"""Zone layers as Shapefiles: reading zipped sets and writing polygons with attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio
from tessera.operators.overlay import shared_areas
from tessera.session import fresh_path
from tessera.sources.files import load_table
from tessera.sources.shapefile import read_shapefile, short_names, write_shapefile

COUNTY_COLUMNS = ["GEOID", "STATEFP", "NAME", "NAMELSAD", "ALAND", "geometry"]


def read_zone_shapefile(spark: SparkSession, path: str, records_per_partition: int = 20000) -> DataFrame:
    """Attributes and rings of every record of a zipped (or plain) polygon Shapefile."""
    return read_shapefile(spark, path, records_per_partition)


def zip_land_share(zips: DataFrame) -> DataFrame:
    """ZIP areas with ``share_of_land = ALAND10 / (ALAND10 + AWATER10)``."""
    return zips.withColumn("share_of_land", ratio(F.col("ALAND10"), F.col("ALAND10") + F.col("AWATER10")))


def run_write_zone_shapefile(spark: SparkSession, data_dir: str, out: str | None = None, single_file: bool = False):
    """Write ZIP areas with their land share as a Shapefile set and read it back.

    Attribute names are cut to 10 characters (``share_of_land`` is stored as
    ``share_of_l``).
    """
    out = out or fresh_path(spark, "zip-areas-shp")
    df = zip_land_share(load_table(spark, data_dir, "zip_areas")).select(
        "ZCTA5CE10", "ALAND10", "AWATER10", "share_of_land", "geometry"
    )
    write_shapefile(df, out, single_file=single_file)
    names = short_names([c for c in df.columns if c != "geometry"])
    back = read_shapefile(spark, out)
    return back.select(*[names[c] for c in ["ZCTA5CE10", "ALAND10", "AWATER10", "share_of_land"]], "geometry")


def zone_crosswalk(zips: DataFrame, counties: DataFrame) -> DataFrame:
    """Which part of each ZIP area lies in which county: ``ZCTA5CE10, GEOID, zip_share, county_share``.

    Shares are parts of the areas of the ZIP area and of the county. An overlap of less than a
    billionth of the ZIP area counts as touching and gives no row.
    """
    found = shared_areas(zips, counties, "ZCTA5CE10", "GEOID").filter("area >= 1e-9 * left_area")
    return found.select("ZCTA5CE10", "GEOID", (F.col("area") / F.col("left_area")).alias("zip_share"), (F.col("area") / F.col("right_area")).alias("county_share"))


def run_zone_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_crosswalk(load_table(spark, data_dir, "zip_areas"), load_table(spark, data_dir, "counties"))
