"""Plain-Python point-in-polygon used as an independent check of the grid join."""

from __future__ import annotations

import math


def on_segment(px, py, x1, y1, x2, y2) -> bool:
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def contains(rings, px, py) -> bool:
    inside = False
    for ring in rings:
        pts = [(p["x"], p["y"]) if isinstance(p, dict) else (p[0], p[1]) for p in ring]
        if len(pts) < 2:
            continue
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
            if on_segment(px, py, x1, y1, x2, y2):
                return True
            if (y1 > py) != (y2 > py):
                x_at = (x2 - x1) * (py - y1) / (y2 - y1) + x1
                if px < x_at:
                    inside = not inside
    return inside


def to_float(v):
    if v is None:
        return None
    try:
        f = float(str(v).strip())
    except ValueError:
        return None
    if math.isnan(f) or math.isinf(f):
        return None
    return f


def brute_join(points, zones):
    """points: iterable of (id, x, y); zones: iterable of (key, rings). Returns a sorted list of (id, key)."""
    boxes = []
    for key, rings in zones:
        xs = [p["x"] for r in rings for p in r]
        ys = [p["y"] for r in rings for p in r]
        boxes.append((key, rings, min(xs), max(xs), min(ys), max(ys)))
    out = []
    for pid, x, y in points:
        fx, fy = to_float(x), to_float(y)
        if fx is None or fy is None:
            continue
        for key, rings, x0, x1, y0, y1 in boxes:
            if x0 <= fx <= x1 and y0 <= fy <= y1 and contains(rings, fx, fy):
                out.append((pid, key))
    return sorted(out)
