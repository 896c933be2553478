"""Row filters by divisibility: rows whose value is a multiple of all, or any, of some bases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import all_of, any_of, divisible_by


def filter_multiples(df: DataFrame, col: str, bases: list[int], match: str = "all") -> DataFrame:
    """Rows whose ``col`` is divisible by all (``match='all'``) or any (``'any'``) of ``bases``."""
    preds = [divisible_by(F.col(col), b) for b in bases]
    if match == "all":
        return df.filter(all_of(*preds))
    if match == "any":
        return df.filter(any_of(*preds))
    raise ValueError(f"match must be all or any, not {match!r}")
