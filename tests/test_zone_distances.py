"""Nearest zones and shared areas against plain calculations on shapes made up for the tests."""

import os

import numpy as np
import pytest

from tessera.operators.nearest import nearest_zone
from tessera.operators.overlay import shared_areas
from tessera.plans import geoposts, zones
from tests.compare import duck

ZONES = "name string, geometry array<array<struct<x:double,y:double>>>"


def distances(rings, x, y):
    edges = np.array([(*a, *b) for ring in rings for a, b in zip(ring, ring[1:])])
    dx, dy = edges[:, 2] - edges[:, 0], edges[:, 3] - edges[:, 1]
    length = dx * dx + dy * dy
    along = np.clip(((x - edges[:, 0]) * dx + (y - edges[:, 1]) * dy) / np.where(length > 0, length, 1), 0, 1)
    return np.hypot(x - edges[:, 0] - along * dx, y - edges[:, 1] - along * dy).min()


@pytest.mark.parametrize("cell_size", [None, 0.5, 40.0])
def test_nearest_zone_equals_all_pairs(spark, cell_size):
    """Triangles of very different size, points far away, on borders, halfway between equal zones, and without coordinates."""
    random = np.random.default_rng(8)
    layer = []
    for i in range(40):
        ring = [tuple(map(float, p)) for p in random.uniform(-50, 50, 2) + random.normal(0, random.choice([0.5, 3, 20]), (3, 2))]
        layer.append((f"z{i:02}", [ring + ring[:1]]))
    layer += [("b", [[(200.0, 0.0), (200.0, 2.0), (199.0, 1.0), (200.0, 0.0)]]), ("a", [[(202.0, 0.0), (202.0, 2.0), (203.0, 1.0), (202.0, 0.0)]])]
    points = [(i, *map(float, p)) for i, p in enumerate(random.uniform(-80, 80, (120, 2)))]
    points += [(900, 201.0, 1.0), (901, 1e6, -1e6), (902, 200.0, 1.0), (902, 200.0, 1.0)]
    df = spark.createDataFrame([*points, (903, None, 1.0), (904, float("nan"), 1.0)], "id long, x double, y double")
    found = sorted((r.id, r.name, r.distance) for r in nearest_zone(df, spark.createDataFrame(layer, ZONES), cell_size=cell_size).collect())
    want = []
    for i, x, y in points:
        far = {name: distances(rings, x, y) for name, rings in layer}
        want.append((i, min(n for n, d in far.items() if d <= min(far.values()) + 1e-9), min(far.values())))
    assert [f[:2] for f in found] == [w[:2] for w in sorted(want)]
    assert [f[2] for f in found] == pytest.approx([w[2] for w in sorted(want)], abs=1e-9)


def test_nearest_counties_of_posts_outside(spark, table_dir):
    """Every post that lies in no county has one row, and its distance is that of an all-pairs search."""
    found = geoposts.run_nearest_county(spark, table_dir).collect()
    outside = duck(table_dir).execute(geoposts.UNMATCHED_GEO_POSTS_SQL).fetchall()
    places = {r[0]: (float(r[1]), float(r[2])) for r in outside if r[3] == "outside"}
    assert sorted(r.id for r in found) == sorted(r[0] for r in outside if r[3] == "outside")
    layer = {r.GEOID: [[(p.x, p.y) for p in ring] for ring in r.geometry] for r in spark.read.parquet(os.path.join(table_dir, "counties.parquet")).collect()}
    for r in found[::40]:
        far = {name: distances(rings, *places[r.id]) for name, rings in layer.items()}
        assert r.GEOID == min(n for n, d in far.items() if d <= min(far.values()) + 1e-9)
        assert r.distance == pytest.approx(min(far.values()), abs=1e-9)


def test_no_zones(spark):
    none = spark.createDataFrame([], ZONES)
    assert nearest_zone(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), none, cell_size=1.0).count() == 0


@pytest.mark.parametrize("cell_size,slant", [(None, 0.0), (3.0, 0.0), (2.5, 0.37), (100.0, -0.8)])
def test_shared_areas_equal_counted_squares(spark, cell_size, slant):
    """Zones of several rectangles, which cut holes where they overlap; areas are counted square by square.

    Slanting moves every point sideways by a part of its height, which keeps all areas.
    """
    random = np.random.default_rng(6)

    def layer(names):
        rows, inside = [], {}
        for name in names:
            rings, squares = [], np.zeros((20, 20), bool)
            for _ in range(4):
                (x0, x1), (y0, y1) = (sorted(map(int, random.choice(21, 2, replace=False))) for _ in range(2))
                squares[x0:x1, y0:y1] ^= True
                ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)][::random.choice([-1, 1])]
                rings.append([(x + slant * y, float(y)) for x, y in ring])
            rows.append((name, rings))
            inside[name] = squares
        return spark.createDataFrame(rows, ZONES), inside

    (left, a), (right, b) = layer("abcdef"), layer("uvwxyz")
    found = {(r.left_name, r.right_name): (r.area, r.left_area, r.right_area) for r in shared_areas(
        left.withColumnRenamed("name", "left_name"), right.withColumnRenamed("name", "right_name"), "left_name", "right_name", cell_size=cell_size).collect()}
    for i, x in a.items():
        for j, y in b.items():
            area = found.get((i, j), (0, x.sum(), y.sum()))
            assert area == pytest.approx(((x & y).sum(), x.sum(), y.sum()), abs=1e-9)


def test_zip_areas_are_shared_out(spark, data_root):
    """What counties cover of a ZIP area adds up to 1 at most, and to 1 for most ZIP areas."""
    shares = {}
    for r in zones.run_zone_crosswalk(spark, os.path.join(data_root, "sf0.01")).collect():
        assert 0 < r.zip_share <= 1 + 1e-9 and 0 < r.county_share <= 1 + 1e-9
        shares[r.ZCTA5CE10] = shares.get(r.ZCTA5CE10, 0) + r.zip_share
    assert max(shares.values()) <= 1 + 1e-9
    assert sum(s > 1 - 1e-9 for s in shares.values()) > 0.8 * len(shares)
