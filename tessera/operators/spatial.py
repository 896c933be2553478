"""Point-in-polygon join planned as a grid equi-join (filter and refine).

Zones are polygons stored as lists of closed rings. A point belongs to a zone
when it lies on one of the zone's ring edges, or when a ray from it crosses the
zone's edges an odd number of times (even-odd rule; holes and extra parts are
just more rings). Coordinates are planar.

Plan, after partition-based spatial-merge join (Patel and DeWitt, SIGMOD 1996):

1. Zone side, built once from the zone table: every ring edge is assigned to the
   grid rows its y-extent touches; every grid cell of a zone's bounding box
   receives the edges of its row that reach at least as far right as the cell.
   Those are exactly the edges a rightward ray from a point in the cell can
   cross or touch, so the exact test below never needs the rest of the zone.
   The result has one row per cell holding the array of its zones.
2. Point side: each point gets its one cell, ``floor(coord / cell_size)``, and
   is equi-joined on the cell to the zone side, meeting at most one row. No
   pairs need removing afterwards, and asking which points fall in no zone,
   or in several, needs no grouping.
   A cell that no edge of a zone touches is marked wholly inside (one ray
   test from its center at build time) or left out, so its points need no
   edge tests at all.
3. Refine with a bounding-box test, then an on-segment test and a crossing
   count over the cell's edges of each candidate zone.

The zone side grows with the zones, not with the points. It is built once,
checkpointed to the shared checkpoint folder, and measured while it is
written: under ``broadcast_limit_bytes`` it is broadcast and the point side is
never shuffled; above it both sides shuffle on the cell and adaptive execution
splits hot cells (one cluster of points may hold a large share of all rows).
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import coordinate
from tessera.sources.files import filesystem

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Rough bytes per zone-cell row and per edge held in it, used for the size check.
_ROW_BYTES = 96
_EDGE_BYTES = 40


def _closed(ring: Column) -> Column:
    n = F.size(ring)
    return F.when(F.element_at(ring, 1) == F.element_at(ring, n), ring).otherwise(
        F.concat(ring, F.array(F.element_at(ring, 1)))
    )


def _ring_edges(geometry: Column) -> Column:
    """``array<array<point>>`` to a flat array of edges struct<x1,y1,x2,y2>."""
    def edges(ring):
        r = _closed(ring)
        n = F.size(r)
        return F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.struct(
                F.element_at(r, i)["x"].alias("x1"),
                F.element_at(r, i)["y"].alias("y1"),
                F.element_at(r, i + 1)["x"].alias("x2"),
                F.element_at(r, i + 1)["y"].alias("y2"),
            ),
        )

    usable = F.filter(geometry, lambda ring: F.size(ring) >= 2)
    return F.flatten(F.transform(usable, edges))


def _cell(v: Column, cell_size: float) -> Column:
    return F.floor(v / F.lit(cell_size)).cast("bigint")


#: A zone that would span more cells than this gets coarser ones, in an index of its own.
MAX_CELLS_ACROSS = 64

_CELL_SIZES: dict[tuple, list[float]] = {}


def _extent(geometry: str) -> Column:
    """The larger side of a zone's bounding box."""
    points = F.flatten(F.col(geometry))
    xs, ys = F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])
    return F.coalesce(F.greatest(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys)), F.lit(0.0))


def default_cell_sizes(zones: DataFrame, geometry: str = "geometry") -> list[float]:
    """Cell sizes for the zones, smallest first: mostly one, and more if some zones are far wider than others.

    A size is a quarter of the median extent, as a power of two, so a typical
    zone spans a few cells: each point meets few candidates, and most cells of a
    zone are wholly inside it. Zones over ``MAX_CELLS_ACROSS`` cells wide are
    left to the next size, taken from their own median; at least half of the
    zones find their size each time. Results do not depend on the sizes, so they
    are remembered per zone plan for the life of the process.
    """
    key = (zones.semanticHash(), geometry)
    if key not in _CELL_SIZES:
        sizes, extents, least = [], zones.select(_extent(geometry).alias("e")), 0.0
        while median := extents.filter(F.col("e") > least).agg(F.percentile_approx("e", 0.5)).first()[0]:
            sizes.append(2.0 ** round(math.log2(median / 4)))
            least = sizes[-1] * MAX_CELLS_ACROSS
        _CELL_SIZES[key] = sizes or [1.0]
    return _CELL_SIZES[key]


def _levels(zones: DataFrame, geometry: str) -> list[tuple[DataFrame, float]]:
    """The zones by cell size."""
    sizes = default_cell_sizes(zones, geometry)
    if len(sizes) == 1:
        return [(zones, sizes[0])]
    limits = [-1.0, *(s * MAX_CELLS_ACROSS for s in sizes[:-1]), float("inf")]
    extent = _extent(geometry)
    return [(zones.filter((extent > low) & (extent <= high)), size) for low, high, size in zip(limits, limits[1:], sizes)]


def zone_index(zones: DataFrame, geometry: str, cell_size: float, payload: list[str]) -> DataFrame:
    """The zone side of the join: one row per grid cell.

    Columns: ``_ci``, ``_cj`` (the cell) and ``_zones``, the array of zones
    whose bounding box overlaps the cell, each a struct of the payload
    columns, ``_bbox`` and ``_edges`` (only the edges a point in this cell can
    touch or cross with a rightward ray). A cell's array is bounded by the zone
    layer, never by the points.
    """
    # A row id per zone keeps zones apart even when their attributes repeat.
    z = zones.select(
        F.monotonically_increasing_id().alias("_zid"),
        *[F.col(c) for c in payload],
        _ring_edges(F.col(geometry)).alias("_edges_all"),
    )
    z = z.filter(F.size("_edges_all") > 0)
    xs = F.transform("_edges_all", lambda e: F.least(e["x1"], e["x2"]))
    xe = F.transform("_edges_all", lambda e: F.greatest(e["x1"], e["x2"]))
    ys = F.transform("_edges_all", lambda e: F.least(e["y1"], e["y2"]))
    ye = F.transform("_edges_all", lambda e: F.greatest(e["y1"], e["y2"]))
    z = z.withColumn(
        "_bbox",
        F.struct(
            F.array_min(xs).alias("xmin"), F.array_max(xe).alias("xmax"),
            F.array_min(ys).alias("ymin"), F.array_max(ye).alias("ymax"),
        ),
    )
    cs = float(cell_size)
    # Every edge with its row range and the last column its x-extent reaches.
    edges = z.select(
        "_zid", *payload, "_bbox",
        F.explode(F.transform(
            "_edges_all",
            lambda e: F.struct(
                e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"),
                _cell(F.least(e["y1"], e["y2"]), cs).alias("j0"),
                _cell(F.greatest(e["y1"], e["y2"]), cs).alias("j1"),
                _cell(F.greatest(e["x1"], e["x2"]), cs).alias("imax"),
            ),
        )).alias("e"),
    )
    rows = edges.select("_zid", *payload, "_bbox", F.explode(F.sequence("e.j0", "e.j1")).alias("_cj"), "e")
    # Gather each zone's edges per grid row; a row of one zone is bounded by that zone's size.
    per_row = rows.groupBy("_zid", "_cj").agg(
        *[F.first(c).alias(c) for c in payload],
        F.first("_bbox").alias("_bbox"),
        F.collect_list(F.struct("e.x1", "e.y1", "e.x2", "e.y2", "e.imax")).alias("_row_edges"),
    )
    cells = per_row.select(
        *payload, "_cj", "_bbox", "_row_edges",
        F.explode(F.sequence(_cell(F.col("_bbox.xmin"), cs), _cell(F.col("_bbox.xmax"), cs))).alias("_ci"),
    )
    # A cell that no edge of the zone touches is wholly inside or wholly outside
    # it: one ray test from its center decides, and its points need no edge
    # tests. The cell is widened by a hair so that rounding of a point's cell
    # can never move a boundary point into an untouched cell.
    margin = cs * 1e-6
    x0, x1 = F.col("_ci") * cs - margin, (F.col("_ci") + 1) * cs + margin
    y0, y1 = F.col("_cj") * cs - margin, (F.col("_cj") + 1) * cs + margin
    touched = F.exists("_row_edges", lambda e: _segment_meets_box(e, x0, x1, y0, y1))
    cells = cells.select(
        *payload, "_ci", "_cj", "_bbox", touched.alias("_touched"),
        F.transform(
            F.filter("_row_edges", lambda e: e["imax"] >= F.col("_ci")),
            lambda e: F.struct(e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2")),
        ).alias("_edges"),
    )
    center_inside = _contains(F.col("_edges"), (F.col("_ci") + 0.5) * cs, (F.col("_cj") + 0.5) * cs)
    cells = cells.select(
        *payload, "_ci", "_cj", "_bbox", "_touched",
        F.when(F.col("_touched"), F.col("_edges")).otherwise(F.array().cast(_EDGES_TYPE)).alias("_edges"),
        (~F.col("_touched") & center_inside).alias("_inside"),
    ).filter(F.col("_inside") | (F.col("_touched") & (F.size("_edges") > 0)))
    entry = F.struct(*[F.col(c) for c in payload], F.col("_bbox"), F.col("_edges"), F.col("_inside"))
    return cells.groupBy("_ci", "_cj").agg(F.collect_list(entry).alias("_zones"))


_EDGES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _segment_meets_box(e, x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """True when segment ``e`` touches the closed box [x0, x1] x [y0, y1].

    The boxes must overlap, and the segment's line must not leave all four
    corners strictly on one side.
    """
    overlap = (
        (F.greatest(e["x1"], e["x2"]) >= x0) & (F.least(e["x1"], e["x2"]) <= x1)
        & (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1)
    )

    def side(cx, cy):
        return (e["x2"] - e["x1"]) * (cy - e["y1"]) - (e["y2"] - e["y1"]) * (cx - e["x1"])

    corners = [side(x0, y0), side(x0, y1), side(x1, y0), side(x1, y1)]
    all_pos = corners[0] > 0
    all_neg = corners[0] < 0
    for c in corners[1:]:
        all_pos = all_pos & (c > 0)
        all_neg = all_neg & (c < 0)
    return overlap & ~all_pos & ~all_neg


def _contains(edges: Column, px: Column, py: Column) -> Column:
    """Boundary-inclusive even-odd test of point (px, py) against an edge list."""
    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return (
            (cross == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
        )

    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (px < x_at)

    parity = F.aggregate(edges, F.lit(False), lambda acc, e: acc != F.coalesce(crosses(e), F.lit(False)))
    return F.exists(edges, on_edge) | parity


def _coordinate_of(points: DataFrame, c: str | Column) -> Column:
    """A usable double coordinate (null otherwise), parsing text only when the column is text."""
    if isinstance(c, Column):
        return coordinate(c)
    numeric = dict(points.dtypes).get(c) in {"double", "float", "int", "bigint", "smallint", "tinyint"} or \
        str(dict(points.dtypes).get(c, "")).startswith("decimal")
    return coordinate(F.col(c), numeric=numeric)


def _index_size_metrics():
    edges = F.aggregate(F.col("_zones"), F.lit(0).cast("bigint"), lambda acc, z: acc + F.size(z["_edges"]))
    return F.sum(F.size("_zones")).alias("n"), F.sum(edges).alias("e")


def _bytes(n, e) -> int:
    return int((n or 0) * _ROW_BYTES + (e or 0) * _EDGE_BYTES)


_INDEXES: dict[tuple, tuple[DataFrame, int]] = {}


def _file_identity(zones: DataFrame) -> tuple | None:
    """Size and modification time of every input file of ``zones``; None when they cannot be checked."""
    files = zones.inputFiles()
    if not files:
        return None
    ident = []
    for f in sorted(files):
        path = f[len("file:"):] if f.startswith("file:") else f
        if "://" in path or not os.path.exists(path):
            return None
        st = os.stat(path)
        ident.append((path, st.st_size, st.st_mtime_ns))
    return tuple(ident)


def materialized_index(zones: DataFrame, geometry: str, cell_size: float, payload: list[str]) -> tuple[DataFrame, int]:
    """The zone index checkpointed to the shared folder, with its measured size.

    The size is gathered by an ``Observation`` while the checkpoint is written,
    so measuring costs no extra pass. Within a session the checkpointed index
    of a file-backed zone table is reused while its files are unchanged (same
    size and modification time), so jobs that share a zone layer build it once.
    """
    from pyspark.sql.observation import Observation

    files = _file_identity(zones)
    key = None
    if files is not None:
        app = zones.sparkSession.sparkContext.applicationId
        key = (app, zones.semanticHash(), files, geometry, float(cell_size), tuple(payload))
        if key in _INDEXES:
            return _INDEXES[key]
    obs = Observation("zone_index")
    index = zone_index(zones, geometry, cell_size, payload).observe(obs, *_index_size_metrics())
    index = index.checkpoint(eager=True)
    m = obs.get
    built = (index, _bytes(m.get("n"), m.get("e")))
    if key is not None:
        _INDEXES[key] = built
    return built


#: Points that take less than this on disk for each core are spread over all cores.
_SMALL_BYTES = 16 * 1024 * 1024


def _spread_small(points: DataFrame) -> DataFrame:
    """Points from a few small files, dealt out to all cores, since the exact test takes more time than a small shuffle.

    Files of unknown size and larger inputs stay as the scan splits them.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    files = [] if points.isStreaming else points.inputFiles()
    if not 0 < len(files) < cores:
        return points
    try:
        size = sum(fs.get_file_info(path).size or 0 for fs, path in map(filesystem, (f.removeprefix("file:") for f in files)))
    except (OSError, ValueError):
        return points
    return points.repartition(cores) if size < _SMALL_BYTES * cores else points


def zone_matches(
    points: DataFrame,
    zones: DataFrame,
    x: str | Column = "x",
    y: str | Column = "y",
    geometry: str = "geometry",
    zone_columns: list[str] | None = None,
    cell_size: float | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
    name: str = "_matches",
) -> DataFrame:
    """Every point row, unchanged and once, plus ``name``: the array of zones containing it.

    Each element is a struct of ``zone_columns``; the array is empty when no
    zone contains the point and null when its coordinates are unusable. A point
    meets at most one row of each index (its cell), so with a broadcast index no row of
    the point side is shuffled.
    """
    payload = zone_columns if zone_columns is not None else [c for c in zones.columns if c != geometry]
    clash = set(payload) & set(points.columns)
    if clash:
        raise ValueError(f"zone columns clash with point columns: {sorted(clash)}")
    px, py = _coordinate_of(points, x), _coordinate_of(points, y)
    joined = _spread_small(points).select("*", px.alias("_px"), py.alias("_py"))
    levels = [(zones, cell_size)] if cell_size else _levels(zones, geometry)
    for n, (part, size) in enumerate(levels):
        # Built once and checkpointed to the shared folder: the size check and the
        # join read the same rows, and a streaming query over the points sees a
        # plain table on its static side.
        index, size_bytes = materialized_index(part, geometry, size, payload)
        index = index.select(F.col("_ci").alias(f"_ci{n}"), F.col("_cj").alias(f"_cj{n}"), F.col("_zones").alias(f"_zones{n}"))
        if size_bytes <= broadcast_limit_bytes:
            index = F.broadcast(index)
        joined = joined.withColumns({f"_ci{n}": _cell(F.col("_px"), size), f"_cj{n}": _cell(F.col("_py"), size)})
        joined = joined.join(index, [f"_ci{n}", f"_cj{n}"], "left")
    near = [F.coalesce(F.col(f"_zones{n}"), F.array()) for n in range(len(levels))]
    candidates = F.concat(*near) if len(near) > 1 else near[0]
    qx, qy = F.col("_px"), F.col("_py")

    def holds(zone):
        b = zone["_bbox"]
        in_box = (qx >= b["xmin"]) & (qx <= b["xmax"]) & (qy >= b["ymin"]) & (qy <= b["ymax"])
        return in_box & (zone["_inside"] | _contains(zone["_edges"], qx, qy))

    usable = qx.isNotNull() & qy.isNotNull()
    found = F.transform(
        F.filter(candidates, holds),
        lambda zone: F.struct(*[zone[c].alias(c) for c in payload]) if payload else F.struct(F.lit(True).alias("_in")),
    )
    # Emitted through a generator so the array is an attribute of its own: later
    # filters on it (an inferred size check, "no zone", "two or more zones")
    # cannot be inlined back into the expression, which would test every point twice.
    return joined.select(*points.columns, F.explode_outer(F.array(F.when(usable, found))).alias(name))


def spatial_join(
    points: DataFrame,
    zones: DataFrame,
    x: str | Column = "x",
    y: str | Column = "y",
    geometry: str = "geometry",
    zone_columns: list[str] | None = None,
    cell_size: float | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Inner join of points to every zone that contains them.

    Returns all point columns plus ``zone_columns`` (default: every zone column
    except the geometry). A point in no zone, or without usable coordinates,
    gives no row; a point on an edge shared by two zones gives two rows. The
    result does not depend on ``cell_size`` or on partitioning.
    """
    payload = zone_columns if zone_columns is not None else [c for c in zones.columns if c != geometry]
    m = zone_matches(points, zones, x, y, geometry, payload, cell_size, broadcast_limit_bytes, "_m")
    return m.select(*points.columns, F.explode("_m").alias("_z")).select(
        *points.columns, *[F.col("_z")[c].alias(c) for c in payload]
    )


def points_without_zone(
    points: DataFrame,
    zones: DataFrame,
    x: str | Column = "x",
    y: str | Column = "y",
    geometry: str = "geometry",
    cell_size: float | None = None,
) -> DataFrame:
    """Points that fall in no zone, with ``reason`` 'bad_coordinates' or 'outside'.

    One pass over the points with no shuffle: repeated rows stay repeated.
    """
    m = zone_matches(points, zones.select(geometry), x, y, geometry, [], cell_size, name="_m")
    reason = F.when(F.col("_m").isNull(), F.lit("bad_coordinates")).otherwise(F.lit("outside"))
    return m.filter(F.col("_m").isNull() | (F.size("_m") == 0)).select(*points.columns, reason.alias("reason"))
