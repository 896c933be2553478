"""Struct and array helpers for nested records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def prune_struct(c, fields: list[str]) -> Column:
    """A struct of the given fields only. A null struct gives a struct of nulls."""
    col = as_col(c)
    return F.struct(*[col.getField(f).alias(f) for f in fields])


def hashtag_texts(c) -> Column:
    """``array<struct<text,...>>`` to the array of its ``text`` fields; null stays null.

    A plain field read on the array (not a lambda), so Parquet scans read only
    the ``text`` of each element.
    """
    return as_col(c).getField("text")


def most_frequent(c, k: int = 5, value_name: str = "value") -> Column:
    """``array<string>`` to at most k structs (value, count), most frequent first.

    Nulls are skipped; ties go to the smaller value. The work is local to one
    row's array, so it suits short arrays; whole groups should use
    ``operators.top_k_per_group`` instead.
    """
    arr = F.filter(as_col(c), lambda x: x.isNotNull())
    counted = F.transform(
        F.array_distinct(arr),
        lambda v: F.struct(
            v.alias(value_name),
            F.size(F.filter(arr, lambda x: x == v)).cast("bigint").alias("count"),
        ),
    )
    ordered = F.array_sort(
        counted,
        lambda l, r: F.when(l["count"] > r["count"], -1)
        .when(l["count"] < r["count"], 1)
        .when(l[value_name] < r[value_name], -1)
        .when(l[value_name] > r[value_name], 1)
        .otherwise(0),
    )
    return F.slice(ordered, 1, k)
