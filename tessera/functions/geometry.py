"""Geometry as plain Spark types.

A point is ``struct<x: double, y: double>``; a polygon or multipolygon is the
list of its closed rings, ``array<array<struct<x, y>>>``. Holes and extra parts
are just more rings, because the inside test uses the even-odd rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col

POINT_TYPE = "struct<x:double,y:double>"
NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)$"
RINGS_TYPE = "array<array<struct<x:double,y:double>>>"


def coordinate(c, numeric: bool = False) -> Column:
    """Number or text to a double; null, empty, non-numeric and NaN give null.

    Only decimal notation counts as a number, and ``Infinity`` with a sign or none.

    Pass ``numeric=True`` for a numeric column, which then skips the text parse.
    """
    col = as_col(c)
    if numeric:
        value = col.cast("double")
    else:
        text = F.trim(col.cast("string"))
        value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value), value)


def make_point(x, y, numeric: bool = False) -> Column:
    """A point from longitude and latitude given as numbers or text; null when either is unusable."""
    px, py = coordinate(x, numeric), coordinate(y, numeric)
    return F.when(px.isNotNull() & py.isNotNull(), F.struct(px.alias("x"), py.alias("y")))
