"""Sessionization: split each key's events into runs separated by more than ``gap`` of silence.

Events are first grouped by key and time slice. A slice is as long as ``gap``,
so it never holds a break, and plain aggregates with a partial step before the
shuffle are enough. The second step stitches the slices of each key in time
order; their number is bounded by the key's time span, not by its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    keys: list[str],
    time: str,
    gap: int,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per session: the keys, ``start``, ``end``, ``events`` and one column per entry of ``sums``.

    ``time`` is a numeric column (for example epoch seconds); a new session
    starts at a key's first event and whenever the gap to the previous event
    is greater than ``gap`` (a gap of exactly ``gap`` continues). ``sums``
    maps output names to columns summed over the session (null when all are
    null).
    """
    sums = sums or {}
    pieces = events.groupBy(*keys, F.floor(F.col(time) / gap).alias("_slice")).agg(
        F.min(time).alias("start"), F.max(time).alias("end"), F.count(F.lit(1)).alias("events"),
        *[F.sum(c).alias(n) for n, c in sums.items()],
    )
    wk = Window.partitionBy(*keys).orderBy("start")
    new = F.coalesce(F.col("start") - F.lag("end").over(wk) > gap, F.lit(True))
    pieces = pieces.withColumn("_sid", F.sum(new.cast("int")).over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy(*keys, "_sid").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"),
        *[F.sum(n).alias(n) for n in sums],
    ).drop("_sid")
