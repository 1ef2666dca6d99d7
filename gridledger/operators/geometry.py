"""Polygon-polygon relations: grid-cell candidates in Spark, exact tests
on Arrow batches.

Candidate pairs come from an equi-join on the grid cells of bounding boxes
(no all-pairs comparison); the exact segment and containment tests run in
``mapInPandas`` with NumPy, one batch of candidate pairs at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.spatial import CELL_DEGREES, polygon_cells

# Python workers may not have this package installed; ship the exact tests
# with the task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPS = 1e-9


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_relation(ax, ay, bx, by):
    """(any contact, any proper crossing) between the edges of two rings."""
    p1x, p1y, p2x, p2y = ax[:-1, None], ay[:-1, None], ax[1:, None], ay[1:, None]
    q1x, q1y, q2x, q2y = bx[None, :-1], by[None, :-1], bx[None, 1:], by[None, 1:]
    d1 = _orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d2 = _orient(q1x, q1y, q2x, q2y, p2x, p2y)
    d3 = _orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d4 = _orient(p1x, p1y, p2x, p2y, q2x, q2y)
    s1, s2, s3, s4 = (np.where(np.abs(d) <= EPS, 0, np.sign(d)) for d in (d1, d2, d3, d4))
    proper = (s1 * s2 < 0) & (s3 * s4 < 0)

    def on_seg(ox, oy, ex, ey, px, py, s):
        return (s == 0) & (np.minimum(ox, ex) - EPS <= px) & (px <= np.maximum(ox, ex) + EPS) \
            & (np.minimum(oy, ey) - EPS <= py) & (py <= np.maximum(oy, ey) + EPS)

    touch = (on_seg(q1x, q1y, q2x, q2y, p1x, p1y, s1) | on_seg(q1x, q1y, q2x, q2y, p2x, p2y, s2)
             | on_seg(p1x, p1y, p2x, p2y, q1x, q1y, s3) | on_seg(p1x, p1y, p2x, p2y, q2x, q2y, s4))
    return bool((proper | touch).any()), bool(proper.any())


def points_location(px, py, xs, ys):
    """Per point: 1 strictly inside, 0 on the boundary, -1 outside."""
    x1, y1, x2, y2 = xs[None, :-1], ys[None, :-1], xs[None, 1:], ys[None, 1:]
    X, Y = px[:, None], py[:, None]
    cross = _orient(x1, y1, x2, y2, X, Y)
    on = ((np.abs(cross) <= EPS) & (np.minimum(x1, x2) - EPS <= X) & (X <= np.maximum(x1, x2) + EPS)
          & (np.minimum(y1, y2) - EPS <= Y) & (Y <= np.maximum(y1, y2) + EPS)).any(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = x1 + (Y - y1) * (x2 - x1) / (y2 - y1)
    crosses = ((y1 > Y) != (y2 > Y)) & (X < xint)
    inside = (crosses.sum(axis=1) % 2) == 1
    return np.where(on, 0, np.where(inside, 1, -1))


def _probe_points(xs, ys):
    """Ring vertices plus edge midpoints: interior contact shows at one of them."""
    mx, my = (xs[:-1] + xs[1:]) / 2, (ys[:-1] + ys[1:]) / 2
    return np.concatenate([xs[:-1], mx]), np.concatenate([ys[:-1], my])


def relation(ax, ay, bx, by) -> str | None:
    """``touches``, ``overlaps``, ``contains`` (a contains b), ``within`` or
    None when the polygons are disjoint. Equal polygons contain each other."""
    contact, proper = segments_relation(ax, ay, bx, by)
    apx, apy = _probe_points(ax, ay)
    bpx, bpy = _probe_points(bx, by)
    a_in_b = points_location(apx, apy, bx, by)
    b_in_a = points_location(bpx, bpy, ax, ay)
    if not contact and not (a_in_b == 1).any() and not (b_in_a == 1).any():
        return None
    if (a_in_b == 0).all() and (b_in_a == 0).all():  # each lies on the other's border: the same area
        return "contains"
    interiors = proper or (a_in_b == 1).any() or (b_in_a == 1).any()
    if not interiors:
        return "touches"
    if not proper and (b_in_a >= 0).all():
        return "contains"
    if not proper and (a_in_b >= 0).all():
        return "within"
    return "overlaps"


def _scale(xs, ys, factor):
    cx, cy = xs[:-1].mean(), ys[:-1].mean()
    return cx + (xs - cx) * factor, cy + (ys - cy) * factor


def polygon_relations(polygons: DataFrame, poly_id: str, shrink: float | None = None,
                      cell: float = CELL_DEGREES) -> DataFrame:
    """Pairs (left_id < right_id) of intersecting polygons with their relation."""
    cells = polygon_cells(polygons, cell).select(poly_id, "_cx", "_cy", "_minx", "_maxx", "_miny", "_maxy")
    a, b = cells.alias("a"), cells.alias("b")
    pairs = (a.join(b, (F.col("a._cx") == F.col("b._cx")) & (F.col("a._cy") == F.col("b._cy"))
                    & (F.col(f"a.{poly_id}") < F.col(f"b.{poly_id}")))
             .where((F.col("a._minx") <= F.col("b._maxx")) & (F.col("b._minx") <= F.col("a._maxx"))
                    & (F.col("a._miny") <= F.col("b._maxy")) & (F.col("b._miny") <= F.col("a._maxy")))
             .select(F.col(f"a.{poly_id}").alias("left_id"), F.col(f"b.{poly_id}").alias("right_id"))
             .distinct())
    rings = polygons.select(poly_id, "ring_lon", "ring_lat")
    l = rings.select(F.col(poly_id).alias("left_id"), F.col("ring_lon").alias("lx"), F.col("ring_lat").alias("ly"))
    r = rings.select(F.col(poly_id).alias("right_id"), F.col("ring_lon").alias("rx"), F.col("ring_lat").alias("ry"))
    cand = pairs.join(l, "left_id").join(r, "right_id")
    factor = shrink

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                ax, ay = np.asarray(row.lx, float), np.asarray(row.ly, float)
                bx, by = np.asarray(row.rx, float), np.asarray(row.ry, float)
                if factor is not None:
                    ax, ay = _scale(ax, ay, factor)
                    bx, by = _scale(bx, by, factor)
                out.append(relation(ax, ay, bx, by))
            res = pd.DataFrame({"left_id": pdf["left_id"], "right_id": pdf["right_id"], "relation": out})
            yield res[res["relation"].notna()]

    return cand.mapInPandas(test, "left_id string, right_id string, relation string")
