"""Areas that zones of two layers share, summed up over the cells of a common grid.

Both layers are cut into the cells of the spatial join's index, where each zone
has only the edges that matter within a cell. Cells are measured on their own,
so a zone with very many points is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.spatial import default_cell_sizes, zone_index
from tessera.session import shared_dir


def _crossing_heights(edges: np.ndarray) -> np.ndarray:
    """The y of every point where two edges (x1, y1, x2, y2) cross or touch."""
    x, y, dx, dy = edges[:, 0], edges[:, 1], edges[:, 2] - edges[:, 0], edges[:, 3] - edges[:, 1]
    gap_x, gap_y = x[None] - x[:, None], y[None] - y[:, None]
    turn = dx[:, None] * dy[None] - dy[:, None] * dx[None]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (gap_x * dy[None] - gap_y * dx[None]) / turn
        u = (gap_x * dy[:, None] - gap_y * dx[:, None]) / turn
        return (y[:, None] + t * dy[:, None])[(turn != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)]


def area_inside(box: tuple[float, float, float, float], zones: list[np.ndarray]) -> float:
    """Area of the part of ``box`` (x0, y0, x1, y1) that lies inside every zone by the even-odd rule.

    Each zone is an array of edges, of which those left of the box may be missing. The box is cut
    into horizontal strips at all heights where an edge begins, ends, or
    crosses another or a side of the box. Within a strip all borders are straight and in a fixed order,
    so its area is its height times the width inside at half height.
    """
    x0, y0, x1, y1 = box
    edges = np.concatenate(zones)
    with np.errstate(divide="ignore", invalid="ignore"):
        at_sides = [edges[:, 1] + (side - edges[:, 0]) * (edges[:, 3] - edges[:, 1]) / (edges[:, 2] - edges[:, 0]) for side in (x0, x1)]
    heights = np.concatenate([[y0, y1], edges[:, 1], edges[:, 3], *at_sides, _crossing_heights(edges)])
    heights = np.unique(heights[(heights >= y0) & (heights <= y1)])
    middle = (heights[1:] + heights[:-1])[:, None] / 2
    places, owners = [np.full((len(middle), 1), x0)], [np.full(1, -1)]
    for n, (ax, ay, bx, by) in enumerate(zone.T for zone in zones):
        with np.errstate(divide="ignore", invalid="ignore"):
            at = ax + (middle - ay) * (bx - ax) / (by - ay)
        places.append(np.where((ay > middle) != (by > middle), np.clip(at, x0, x1), x0))
        owners.append(np.full(len(ax), n))
    places, owners = np.concatenate(places, axis=1), np.concatenate(owners)
    order = np.argsort(places, axis=1, kind="stable")
    places, owners = np.take_along_axis(places, order, 1), owners[order]
    # A place is inside a zone if an odd number of its edges lie to the right.
    inside = np.ones((len(middle), places.shape[1] - 1), bool)
    for n in range(len(zones)):
        inside &= (owners == n)[:, :0:-1].cumsum(axis=1)[:, ::-1] % 2 == 1
    return float((np.diff(heights)[:, None] * np.diff(places, axis=1) * inside).sum())


def _measure(size: float):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for i, j, left, right in batch.itertuples(index=False):
                box = (i * size, j * size, (i + 1) * size, (j + 1) * size)
                sides = [[(zone["key"], None if zone["inside"] else np.reshape(zone["edges"], (-1, 4))) for zone in (() if side is None else side)]
                         for side in (left, right)]
                groups = [((a, None), [e]) for a, e in sides[0]] + [((None, b), [e]) for b, e in sides[1]]
                groups += [((a, b), [e, f]) for a, e in sides[0] for b, f in sides[1]]
                for keys, edges in groups:
                    edges = [e for e in edges if e is not None]
                    found.append((*keys, area_inside(box, edges) if edges else size * size))
            yield pd.DataFrame(found, columns=["left", "right", "area"])

    return measure


def shared_areas(left: DataFrame, right: DataFrame, left_key: str, right_key: str, geometry: str = "geometry",
                 cell_size: float | None = None) -> DataFrame:
    """Areas of overlap between the zones of two layers: both keys, ``area``, ``left_area`` and ``right_area``.

    A zone's region is what lies inside by the even-odd rule over all its rings,
    whatever their order and direction. Coordinates are planar. Zones that don't
    overlap give no row; those that touch may give one with an area of about 0.
    Keys are read as strings and should be unique; null keys are left out.
    """
    shared_dir(left.sparkSession)
    size = cell_size or 4 * default_cell_sizes(left, geometry)[0]

    def cells(zones: DataFrame, key: str, name: str) -> DataFrame:
        def packed(zone: Column) -> Column:
            edges = F.flatten(F.transform(zone["_edges"], lambda e: F.array(e["x1"], e["y1"], e["x2"], e["y2"])))
            return F.struct(zone["key"].alias("key"), zone["_inside"].alias("inside"), edges.alias("edges"))

        keyed = zones.filter(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key"), geometry)
        return zone_index(keyed, geometry, size, ["key"]).select("_ci", "_cj", F.transform("_zones", packed).alias(name))

    both = cells(left, left_key, "a").join(cells(right, right_key, "b"), ["_ci", "_cj"], "full").select("_ci", "_cj", "a", "b")
    areas = both.mapInPandas(_measure(size), "left string, right string, area double").groupBy("left", "right").agg(F.sum("area").alias("area")).checkpoint()
    own = [areas.filter(f"{other} IS NULL").select(side, F.col("area").alias(f"{side}_area")) for side, other in (("left", "right"), ("right", "left"))]
    found = areas.filter("left IS NOT NULL AND right IS NOT NULL AND area > 0").join(own[0], "left").join(own[1], "right")
    return found.select(F.col("left").alias(left_key), F.col("right").alias(right_key), "area", "left_area", "right_area")
