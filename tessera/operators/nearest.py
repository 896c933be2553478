"""Nearest zone of each point, by a search that descends a pyramid of grid cells.

The edges of all zones are put into the grid cells they touch. Cells are joined
into ever larger ones, four by four, up to one that holds all. The search starts
there and goes down: of the smaller cells, those stay that may hold the edge
nearest to some point, by the least and greatest distances between two boxes.
It runs once for each cell of points, not for each point, and no point meets
more than the few edges left at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.spatial import _cell, _coordinate_of, _ring_edges, _segment_meets_box, default_cell_sizes
from tessera.session import shared_dir

#: Each step down splits a cell into 4 x 4.
_STEP = 2


def segment_distance(e: Column, x: Column, y: Column) -> Column:
    """Straight-line distance from the point (x, y) to the segment ``e`` (x1, y1, x2, y2)."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((x - e["x1"]) * dx + (y - e["y1"]) * dy) / length).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - (e["x1"] + along * dx), y - (e["y1"] + along * dy))


def _box_distances(i: Column, j: Column, size: float) -> tuple[Column, Column]:
    """The least and greatest distance between the box of a cell of points and the cell (i, j)."""
    gaps, reaches = [], []
    for cell, low, high in ((i, "x0", "x1"), (j, "y0", "y1")):
        start, end = cell * size, (cell + 1) * size
        gaps.append(F.greatest(F.lit(0.0), start - F.col(high), F.col(low) - end))
        reaches.append(F.greatest(F.abs(end - F.col(low)), F.abs(F.col(high) - start)))
    return F.hypot(*gaps), F.hypot(*reaches)


def nearest_zone(points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y", geometry: str = "geometry",
                 tolerance: float = 1e-9, cell_size: float | None = None) -> DataFrame:
    """Every point row with the columns of the zone whose border is nearest, and its ``distance``.

    Distances are planar, to any ring of a zone, however far. Of zones at most
    ``tolerance`` farther than the nearest, the one with the smallest columns, compared in
    their order, is taken. Points without usable coordinates give no row; without zones
    there is none at all.
    """
    shared_dir(points.sparkSession)
    size = cell_size or default_cell_sizes(zones, geometry)[0]
    columns = [c for c in zones.columns if c != geometry]
    edges = zones.select(F.struct(*columns).alias("zone"), F.explode(_ring_edges(F.col(geometry))).alias("e"))
    across = [F.explode(F.sequence(_cell(F.least(f"e.{c}1", f"e.{c}2"), size), _cell(F.greatest(f"e.{c}1", f"e.{c}2"), size))) for c in "xy"]
    edges = edges.select("*", across[0].alias("i")).select("*", across[1].alias("j"))
    edges = edges.filter(_segment_meets_box(F.col("e"), F.col("i") * size, (F.col("i") + 1) * size, F.col("j") * size, (F.col("j") + 1) * size))
    cells = edges.groupBy("i", "j").agg(F.collect_list(F.struct("zone", "e")).alias("edges")).checkpoint()
    ends = cells.agg(F.min("i"), F.max("i"), F.min("j"), F.max("j")).first()
    levels = 0 if ends[0] is None else max(ends[1] - ends[0], ends[3] - ends[2]).bit_length()
    levels = -(-levels // _STEP) * _STEP

    placed = points.withColumns({"_x": _coordinate_of(points, x), "_y": _coordinate_of(points, y)}).filter("_x IS NOT NULL AND _y IS NOT NULL")
    placed = placed.withColumns({"_pi": _cell(F.col("_x"), size), "_pj": _cell(F.col("_y"), size)})
    found = placed.groupBy("_pi", "_pj").agg(F.min("_x").alias("x0"), F.max("_x").alias("x1"), F.min("_y").alias("y0"), F.max("_y").alias("y1"))
    # At most 2 x 2 cells of the top level hold all zones.
    top = cells.select(F.shiftright("i", levels).alias("i"), F.shiftright("j", levels).alias("j")).distinct().collect()
    found = found.select("*", F.inline(F.array(*(F.struct(F.lit(r.i).alias("i"), F.lit(r.j).alias("j")) for r in top)))) if top else \
        found.select("*", F.lit(0).alias("i"), F.lit(0).alias("j")).filter("false")
    of_cell = Window.partitionBy("_pi", "_pj")
    for level in range(levels - _STEP, -1, -_STEP):
        smaller = cells.select(F.shiftright("i", level).alias("i"), F.shiftright("j", level).alias("j")).distinct()
        smaller = smaller.select(F.shiftright("i", _STEP).alias("up_i"), F.shiftright("j", _STEP).alias("up_j"), "i", "j")
        found = found.withColumnsRenamed({"i": "up_i", "j": "up_j"}).join(smaller, ["up_i", "up_j"]).drop("up_i", "up_j")
        least, most = _box_distances(F.col("i"), F.col("j"), size * 2.0 ** level)
        # Rounding must not drop a cell that holds a tie.
        found = found.withColumns({"least": least, "most": F.min(most * (1 + 1e-12)).over(of_cell)})
        found = found.filter(F.col("least") <= F.col("most") + size * 1e-6 + tolerance).drop("least", "most")
    near = found.join(cells, ["i", "j"]).groupBy("_pi", "_pj").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("_edges"))

    distances = F.transform("_edges", lambda n: F.struct(segment_distance(n["e"], F.col("_x"), F.col("_y")).alias("distance"), n["zone"].alias("zone")))
    joined = placed.join(near, ["_pi", "_pj"]).select(*points.columns, F.explode(F.array(distances)).alias("_all"))
    joined = joined.withColumn("distance", F.array_min(F.transform("_all", lambda n: n["distance"])))
    zone = F.array_min(F.transform(F.filter("_all", lambda n: n["distance"] <= F.col("distance") + tolerance), lambda n: n["zone"]))
    return joined.withColumn("_zone", zone).select(*points.columns, "_zone.*", "distance")
