"""The point-in-polygon rule written as plain SQL (DuckDB), used to state what
the spatial jobs return. It tests every point against every zone whose
bounding box holds it, with the same edge arithmetic as ``spatial_join``."""

from __future__ import annotations


def point_in_zone_sql(points: str, x: str, y: str, zones: str, keys: list[str], carry: dict[str, str]) -> str:
    """CTEs ``pts0`` (every point row), ``pts`` (usable points) and ``pip`` (one
    row per point row and containing zone).

    ``points`` and ``zones`` are table names; ``x``/``y`` are SQL expressions
    over a point row; ``carry`` maps output names to point-row expressions to
    keep; ``keys`` are the zone columns to return.
    """
    k = ", ".join(keys)
    zk = ", ".join(f"z.{c}" for c in keys)
    c = ", ".join(f"{expr} AS {name}" for name, expr in carry.items())
    pc = ", ".join(f"p.{name}" for name in carry)
    return f"""
pts0 AS (SELECT row_number() OVER () AS rid, {c}, {x} AS px, {y} AS py FROM {points}),
pts AS (SELECT * FROM pts0 WHERE px IS NOT NULL AND py IS NOT NULL AND isfinite(px) AND isfinite(py)),
zrings AS (SELECT row_number() OVER () AS zid, {k}, geometry FROM {zones}),
rings AS (SELECT zid, {k}, unnest(geometry) AS ring FROM zrings),
ridx AS (SELECT zid, {k}, ring, unnest(range(1, len(ring))) AS i FROM rings),
edges AS (SELECT zid, {k}, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2 FROM ridx),
boxes AS (SELECT zid, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
                 min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax FROM edges GROUP BY zid),
cand AS (SELECT p.rid, b.zid, p.px, p.py FROM pts p JOIN boxes b
         ON p.px BETWEEN b.xmin AND b.xmax AND p.py BETWEEN b.ymin AND b.ymax),
tested AS (
  SELECT c.rid, c.zid,
    bool_or((e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) = 0
            AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    sum(CASE WHEN (e.y1 > c.py) <> (e.y2 > c.py)
              AND c.px < (e.x2 - e.x1) * (c.py - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings
  FROM cand c JOIN edges e ON e.zid = c.zid GROUP BY c.rid, c.zid
),
pip AS (
  SELECT {pc}, p.rid, p.px, p.py, {zk}
  FROM tested t JOIN pts p ON p.rid = t.rid JOIN zrings z ON z.zid = t.zid
  WHERE t.on_edge OR t.crossings % 2 = 1
)
"""
