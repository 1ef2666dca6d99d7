"""Zone overlay areas: exact cases built here, and random concave polygons
against a fine point-grid count."""

import math
import random

import numpy as np
import pytest

from gridledger.operators import overlay


def rect(x0, y0, x1, y1):
    return [float(v) for v in (x0, x1, x1, x0, x0)], [float(v) for v in (y0, y0, y1, y1, y0)]


def edges(*rings):
    return np.vstack([overlay._ring_edges(xs, ys) for xs, ys in rings])


def test_union_is_not_double_counted():
    zone = edges(rect(0, 0, 4, 4))
    shapes = [edges(rect(1, 1, 3, 3)), edges(rect(2, 2, 5, 5))]
    area, covered = overlay.cell_areas(zone, shapes, 0, 10, 0, 10)
    assert area == pytest.approx(16.0)
    assert covered == pytest.approx(4 + 4 - 1)


def test_concave_zone_and_hole():
    # L-shaped zone: [0,4]x[0,1] plus [0,1]x[1,4]; a hole [2,3]x[0.25,0.75]
    l_shape = ([0, 4, 4, 1, 1, 0, 0], [0, 0, 1, 1, 4, 4, 0])
    zone = edges(l_shape, rect(2, 0.25, 3, 0.75))
    area, covered = overlay.cell_areas(zone, [edges(rect(0.5, 0.5, 3.5, 3.5))], 0, 10, 0, 10)
    assert area == pytest.approx(7.0 - 0.5)
    # the shape covers [0.5,3.5]x[0.5,1] of the bar less the hole part, and [0.5,1]x[1,3.5]
    assert covered == pytest.approx(1.5 - 0.25 + 1.25)


def test_cell_clipping_adds_up():
    zone = edges(([0, 3, 0, 0], [0, 0, 3, 0]))
    shapes = [edges(rect(-1, -1, 1.5, 1.5))]
    parts = [overlay.cell_areas(zone, shapes, cx, cx + 1, cy, cy + 1) for cx in range(3) for cy in range(3)]
    assert sum(a for a, _ in parts) == pytest.approx(4.5)
    # the square [0,1.5]x[0,1.5] lies inside the triangle x + y <= 3
    assert sum(c for _, c in parts) == pytest.approx(1.5 * 1.5)


def _star(rng, cx, cy, n, r0, r1):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    radii = [rng.uniform(r0, r1) for _ in range(n)]
    xs = [cx + r * math.cos(a) for a, r in zip(angles, radii)]
    ys = [cy + r * math.sin(a) for a, r in zip(angles, radii)]
    return xs + xs[:1], ys + ys[:1]


def _inside(px, py, xs, ys):
    xs, ys = np.asarray(xs), np.asarray(ys)
    inside = np.zeros(px.shape, bool)
    for x1, y1, x2, y2 in zip(xs[:-1], ys[:-1], xs[1:], ys[1:]):
        cond = (y1 > py) != (y2 > py)
        with np.errstate(divide="ignore", invalid="ignore"):
            xint = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        inside ^= cond & (px < xint)
    return inside


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_concave_against_point_grid(seed):
    rng = random.Random(seed)
    zone_ring = _star(rng, 0, 0, 12, 0.5, 2.0)
    shape_rings = [_star(rng, rng.uniform(-1, 1), rng.uniform(-1, 1), 9, 0.3, 1.5) for _ in range(3)]
    area, covered = overlay.cell_areas(edges(zone_ring), [edges(r) for r in shape_rings], -3, 3, -3, 3)
    g = np.linspace(-3, 3, 1201)
    step = g[1] - g[0]
    px, py = np.meshgrid(g[:-1] + step / 2, g[:-1] + step / 2)
    in_zone = _inside(px, py, *zone_ring)
    in_any = np.zeros(px.shape, bool)
    for r in shape_rings:
        in_any |= _inside(px, py, *r)
    assert area == pytest.approx(in_zone.sum() * step * step, rel=0.01)
    assert covered == pytest.approx((in_zone & in_any).sum() * step * step, rel=0.02, abs=0.01)


def test_overlay_area_on_spark(spark):
    zones = spark.createDataFrame([
        ("z1", *rect(0, 0, 2, 1)),          # spans two cells
        ("z2", *rect(5, 5, 5.5, 5.5)),      # no shape near
        ("z3", *rect(0.2, 2.2, 0.8, 2.8)),  # fully covered by two overlapping shapes
    ], "zone_id string, ring_lon array<double>, ring_lat array<double>")
    shapes = spark.createDataFrame([
        ("s1", *rect(0.5, 0, 1.5, 1)),
        ("s2", *rect(0, 2, 0.6, 3)),
        ("s3", *rect(0.4, 2, 1, 3)),
    ], "shape_id string, ring_lon array<double>, ring_lat array<double>")
    got = {r.zone_id: r for r in overlay.overlay_area(zones, shapes, cell=1.0).collect()}
    scale = overlay.KM_PER_DEGREE ** 2 * math.cos(math.radians(0.5))
    assert got["z1"].area_km2 == pytest.approx(2 * scale)
    assert got["z1"].covered_km2 == pytest.approx(1 * scale)
    assert got["z1"].covered_share == pytest.approx(0.5)
    assert got["z2"].covered_km2 == 0 and got["z2"].covered_share == 0
    assert got["z3"].covered_share == pytest.approx(1.0)


def test_crowded_cell_is_split(monkeypatch):
    """Thousands of edges, with borders that many shapes share, and shapes that hide others."""
    n = 20_000
    turn = np.linspace(0, 2 * math.pi, n + 1)
    zone = edges((5 + 4 * np.cos(turn), 5 + 4 * np.sin(turn)))
    half = edges((5 + 2 * np.cos(turn), 5 + 2 * np.sin(turn)))
    columns = [edges(rect(1 + k % 3, 0, 2 + k % 3, 10)) for k in range(150)]
    swept = []
    sweep = overlay._sweep
    monkeypatch.setattr(overlay, "_sweep", lambda e, *rest: swept.append(len(e)) or sweep(e, *rest))
    area, covered = overlay.cell_areas(zone, [half, *columns], 0, 10, 0, 10)
    assert area == pytest.approx(16 * math.pi, rel=1e-6) and max(swept) <= overlay.MANY
    # the columns cover the zone up to x = 4, one unit left of its centre; the small disc adds its part beyond
    left = 16 * math.acos(1 / 4) - math.sqrt(15)
    small = 4 * math.pi - (4 * math.acos(1 / 2) - math.sqrt(3))
    assert covered == pytest.approx(left + small, rel=1e-6)
