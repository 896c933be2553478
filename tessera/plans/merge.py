"""Upsert of sighting batches into a prepared table.

Rule: per ``global_unique_identifier`` the record with the greatest
``last_edited_date`` seen so far holds; an older or equal version never replaces
it. Because the rule is a maximum, the result does not depend on the order of
batches, and merging a batch twice, or again after a merge that broke off,
changes nothing.

Each batch is prepared once and appended to one Parquet table; reading picks the
latest version of each record. Records whose point lies in no ZIP area are
stored too, so that an older version inside one cannot come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.spatial import zone_matches
from tessera.plans.sightings import PREPARED_COLUMNS, current_records, upper_names
from tessera.sources.files import read_appended

MERGED_COLUMNS = [
    "GLOBAL_UNIQUE_IDENTIFIER", "LAST_EDITED_DATE", "x", "y", "CATEGORY", "COMMON_NAME", "SCIENTIFIC_NAME",
    "OBSERVATION_COUNT", "OBSERVATION_DATE", "ZIPCode",
]
STORED = (
    "GLOBAL_UNIQUE_IDENTIFIER string, LAST_EDITED_DATE timestamp, x double, y double, CATEGORY string, "
    "COMMON_NAME string, SCIENTIFIC_NAME string, OBSERVATION_COUNT string, OBSERVATION_DATE string, zones array<struct<ZIPCode:string>>"
)


class SightingsTable:
    """A prepared sightings table below ``path`` that accepts batches of raw export rows."""

    def __init__(self, spark: SparkSession, path: str, zips: DataFrame) -> None:
        self.spark, self.path = spark, path
        self.zips = zips.select(F.col("ZCTA5CE10").alias("ZIPCode"), "geometry")

    def merge(self, batch: DataFrame) -> None:
        """Upsert one batch of raw rows (the export's columns, any case)."""
        rows = upper_names(current_records(batch.toDF(*map(str.lower, batch.columns)))).select(*PREPARED_COLUMNS, "LAST_EDITED_DATE")
        placed = zone_matches(rows, self.zips, name="zones")
        placed.select(*(column.split()[0] for column in STORED.split(", "))).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame:
        """The latest version of each record, with the array ``zones`` of the ZIP areas that hold its point."""
        stored = read_appended(self.spark, self.path, STORED)
        latest = stored.groupBy("GLOBAL_UNIQUE_IDENTIFIER").agg(F.max_by(F.struct(*stored.columns), "LAST_EDITED_DATE").alias("row"))
        return latest.select("row.*")

    def read(self) -> DataFrame:
        """The prepared table: current records placed in ZIP areas, plus ``LAST_EDITED_DATE``."""
        return self.current().select("*", F.inline("zones")).select(*MERGED_COLUMNS)
