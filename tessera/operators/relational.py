"""Relational building blocks: counts, sums, means, shares, rankings, correlation.

Every aggregate here is an ordinary ``groupBy``, so Spark combines partial
results map-side before the shuffle; a hot key costs one partial row per map
task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions._util import as_col
from tessera.functions.numeric import ratio


def _cols(keys) -> list[Column]:
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return [as_col(k) for k in keys]


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, key, name: str = "count") -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, key, value, invalid: str = "skip", name: str = "avg") -> DataFrame:
    """Mean per key.

    ``invalid`` decides what a null value does: ``skip`` leaves it out of the
    mean (a group of only nulls gives null), ``zero`` counts it as 0, and
    ``error`` fails the job.
    """
    v = as_col(value).cast("double")
    if invalid == "zero":
        v = F.coalesce(v, F.lit(0.0))
    elif invalid == "error":
        v = F.when(v.isNull(), F.raise_error(F.lit("non-numeric value in mean"))).otherwise(v)
    elif invalid != "skip":
        raise ValueError(f"invalid must be skip, zero or error, not {invalid!r}")
    return df.groupBy(*_cols(key)).agg(F.avg(v).alias(name))


def collect_by(df: DataFrame, key, value, name: str = "values") -> DataFrame:
    """The non-null values of each group as a sorted array.

    The array of one group is built in one task; use it only where a group's
    values are known to be few (per-row detail, not per-country lists).
    """
    return df.groupBy(*_cols(key)).agg(F.sort_array(F.collect_list(as_col(value))).alias(name))


def top_k(df: DataFrame, key, k: int, name: str = "count", nulls_last: bool = True) -> DataFrame:
    """The k most frequent values of ``key``; ties by key ascending, null last.

    Planned as a partial count, one shuffle of distinct keys and a
    ``TakeOrderedAndProject``, so no full sort happens.
    """
    keys = _cols(key)
    order = [F.desc(name)] + [k_.asc_nulls_last() if nulls_last else k_.asc_nulls_first() for k_ in keys]
    return count_by(df, keys, name).orderBy(*order).limit(k)


def top_k_per_group(
    counted: DataFrame,
    group,
    item,
    score: str,
    k: int,
    rank_name: str = "rank",
    descending_tiebreak: list[Column] | None = None,
) -> DataFrame:
    """Keep the k best items of each group from already aggregated rows.

    Rows are ranked by ``score`` descending, then by ``item`` ascending.
    The filter on ``row_number`` lets Spark insert a partial per-group limit
    before the shuffle (``WindowGroupLimit``), so even a group that holds a
    third of the data sends at most k rows per map task to its reducer.
    """
    groups = _cols(group)
    items = _cols(item)
    order = [F.col(score).desc()] + (descending_tiebreak or []) + [i.asc_nulls_last() for i in items]
    w = Window.partitionBy(*groups).orderBy(*order)
    return counted.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def share_by(
    df: DataFrame,
    key,
    cond: Column,
    weight: Column | None = None,
    keep_unmatched: bool = False,
    part_name: str = "count",
    total_name: str = "total",
    ratio_name: str = "ratio",
) -> DataFrame:
    """Filtered count (or weighted sum) over the group's total, in one scan and one shuffle.

    ``part`` is null when no row of the group matches; it is never 0-filled.
    ``ratio`` is null when either side is null or the total is 0. With
    ``keep_unmatched=False`` groups without a match are dropped.
    """
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    part = F.sum(F.when(cond, w)) if weight is not None else F.count(F.when(cond, F.lit(1)))
    out = df.groupBy(*_cols(key)).agg(part.alias(part_name), F.sum(w).alias(total_name))
    if weight is None:
        out = out.withColumn(part_name, F.when(F.col(part_name) > 0, F.col(part_name)))
    out = out.withColumn(ratio_name, ratio(F.col(part_name), F.col(total_name)))
    if not keep_unmatched:
        out = out.filter(F.col(part_name).isNotNull())
    return out


def join_totals_inner(part: DataFrame, total: DataFrame, key) -> DataFrame:
    """Pairs a filtered aggregate with its total; keys without a part vanish."""
    return part.join(total, key, "inner")


def join_totals_left(total: DataFrame, part: DataFrame, key) -> DataFrame:
    """Pairs every total with its part, which is null where the key has none."""
    return total.join(part, key, "left")


def pearson(df: DataFrame, a, b, nulls: str = "zero", name: str = "corr") -> DataFrame:
    """Pearson correlation of two columns, one row.

    ``nulls='zero'`` takes a null as 0 and keeps the row; ``'skip'`` drops rows
    where either is null. Null for fewer than two rows or a constant column,
    never an error.
    """
    x, y = as_col(a).cast("double"), as_col(b).cast("double")
    if nulls == "zero":
        x, y = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
    elif nulls == "skip":
        keep = x.isNotNull() & y.isNotNull()
        x, y = F.when(keep, x), F.when(keep, y)
    else:
        raise ValueError(f"nulls must be zero or skip, not {nulls!r}")
    stats = df.select(x.alias("_x"), y.alias("_y")).agg(
        F.regr_sxy("_y", "_x").alias("sxy"),
        F.regr_sxx("_y", "_x").alias("sxx"),
        F.regr_syy("_y", "_x").alias("syy"),
        F.regr_count("_y", "_x").alias("n"),
    )
    value = F.when(
        (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))),
    )
    return stats.select(value.alias(name))


def sql_over_views(spark: SparkSession, sql: str, params: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames. Values are bound as parameters, never pasted into the text."""
    for view, frame in tables.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(sql, args=params or {})
