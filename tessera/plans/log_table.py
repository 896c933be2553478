"""A lasting table of access-log records, filled as log files arrive.

Files arrive in any order, and some arrive again. Each delivery is appended to
one Parquet table, stored by day, with the time of its load. Of several loads of
a file the latest holds, so a delivery can simply be loaded again, also after a
load that broke off.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_day, in_calendar
from tessera.plans.logs import _DAY_SQL, _LOG_RECORDS_SQL, is_header, log_fields
from tessera.sources.files import read_appended

RECORDS = ["line_no", "file_name", "day", "host", "logname", "time", "method", "url", "response", "bytes"]
STORED = ("line_no long, file_name string, host string, logname string, time long, method string, url string, "
          "response int, bytes long, line string, loaded_at long, day date")


class LogTable:
    """The table below ``path``, which every executor can reach."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def load(self, lines: DataFrame) -> None:
        """Store all ``lines`` (``line_no``, ``file_name``, ``line``) of some files in place of those the files had before.

        A line needs seven fields, a response and a time within the years 1 to
        9999 to be a record; any other is kept unchanged, without a day. Repeated
        lines stay. One job loads any number of files.
        """
        parsed = log_fields(lines.select("line_no", "file_name", F.col("line").alias("raw"), F.coalesce("line", F.lit("")).alias("line")))
        complete = ~is_header(F.col("line")) & (F.col("n_fields") >= 7) & F.col("response").isNotNull()
        parsed = parsed.withColumn("day", F.when(complete, epoch_day(in_calendar(F.col("time")))))
        parsed = parsed.withColumns({"line": F.when(F.col("day").isNull(), F.col("raw")), "loaded_at": F.lit(time.time_ns())})
        stored = [column.split()[0] for column in STORED.split(", ")]
        parsed.select(*stored).write.partitionBy("day").mode("append").parquet(self.path)

    def _latest(self) -> DataFrame:
        """What the latest load of each file stored."""
        stored = read_appended(self.spark, self.path, STORED)
        latest = stored.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at")).toDF("name", "at")
        return stored.join(latest, F.col("file_name").eqNullSafe(F.col("name")) & (F.col("loaded_at") == F.col("at")), "left_semi")

    def records(self) -> DataFrame:
        """One row for each record; rows of a day lie together."""
        return self._latest().filter("day IS NOT NULL").select(*RECORDS)

    def quarantined(self) -> DataFrame:
        """``line_no``, ``file_name`` and ``line`` of the lines that are neither record nor header."""
        lines = self._latest().filter("day IS NULL").select("line_no", "file_name", "line")
        return lines.filter(F.coalesce(~is_header(F.col("line")), F.lit(True)))


LOADED_RECORDS_SQL = _LOG_RECORDS_SQL + f"""
SELECT line_no, file_name, {_DAY_SQL} AS day, host, logname, ts AS "time", method, url, response, bytes
FROM rec WHERE n_fields >= 7 AND response IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
"""
