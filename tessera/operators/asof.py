"""As-of join: the latest known value of a key at given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_as_of(values: DataFrame, moments: DataFrame, key: str, slice_length: int) -> DataFrame:
    """``moments`` with ``value``: the latest one of the same key at or before each moment, null if there is none.

    ``values`` has the columns ``key``, ``at`` (a whole number), ``tie`` and
    ``value``; of several at the same time, that with the greatest ``tie`` is the latest. Null
    values are passed over. ``moments`` has ``key`` and ``at``, beside others, which are kept.

    Both sides are sorted together within slices of ``slice_length``, and the last value of
    each slice is handed on to later ones. So a key with a third of all rows is
    spread over as many tasks as it has slices.
    """
    others = [c for c in moments.columns if c not in (key, "at")]
    part = F.floor(F.col("at") / slice_length).alias("_slice")
    known = values.filter(F.col("value").isNotNull()).select(key, part, "at", F.lit(0).alias("_asks"), "tie", "value")
    asked = moments.select(key, part, "at", F.lit(1).alias("_asks"), F.struct(*others).alias("_row"))
    within = Window.partitionBy(key, "_slice").orderBy("at", "_asks", "tie").rowsBetween(Window.unboundedPreceding, 0)
    rows = known.unionByName(asked, allowMissingColumns=True)
    rows = rows.withColumn("value", F.last("value", ignorenulls=True).over(within)).filter("_asks = 1")
    # One row per key and slice that has values, and one per slice that asks.
    ends = known.groupBy(key, "_slice").agg(F.max_by("value", F.struct("at", "tie")).alias("end"))
    ends = ends.unionByName(asked.select(key, "_slice").distinct(), allowMissingColumns=True).groupBy(key, "_slice").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_before", F.last("end", ignorenulls=True).over(earlier)).drop("end")
    return rows.join(ends, [key, "_slice"]).select(key, "at", "_row.*", F.coalesce("value", "_before").alias("value"))
