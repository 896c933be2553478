"""Arithmetic helpers and predicate combinators."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def ratio(a, b) -> Column:
    """Floating-point division that gives null for a null or zero divisor."""
    return F.try_divide(as_col(a).cast("double"), as_col(b).cast("double"))


def divisible_by(c, base: int) -> Column:
    """True when the value is a multiple of ``base``."""
    if base == 0:
        raise ValueError("base must be non-zero")
    return (as_col(c) % F.lit(base)) == 0


def all_of(*predicates: Column) -> Column:
    """Conjunction of predicates; true when empty."""
    return reduce(and_, predicates, F.lit(True))


def any_of(*predicates: Column) -> Column:
    """Disjunction of predicates; false when empty."""
    return reduce(or_, predicates, F.lit(False))
