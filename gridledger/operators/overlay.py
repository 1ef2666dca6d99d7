"""Area of zones covered by the union of a set of shapes.

Zones and shapes are rings of longitude and latitude (one ring per row).
Rows sharing a shape id are parts or holes of one shape, read by the
even-odd rule; rows sharing a zone id are separate parts of the zone.
A zone's total area is the shoelace area of its rings, computed natively.
The covered area is split by grid cell: every zone is paired with the
shapes whose bounding boxes touch a cell its own box touches (an equi-join
on the cell, never all pairs), and only cells holding a shape reach Python.
Rings are cut into cells first, so a cell gets only the edges that matter inside it.

Each (zone, cell) group is measured exactly. A crowded box is split into quarters until few edges
are left in each; a quarter that a shape fills needs no other shape. What is left is swept in
vertical slabs: between consecutive x breakpoints (vertices, edge crossings, crossings of the box's
top and bottom) every edge is a straight segment and no two cross, so the covered length along a
vertical line is linear in x and the slab's area is its width times the length at its middle.
Summing cells gives exact areas of the union, where summing pairwise overlaps would count
overlapping shapes twice.

Areas are reported in km2 with the local scale of a degree (111.32 km north
and 111.32 km times the cosine of the latitude east: the cell's middle for
covered parts, the middle of the ring's latitude range for whole zones), which is precise
for areas a degree or so across.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.spatial import CELL_DEGREES, ring_area

# Python workers may not have this package installed; ship the sweep with
# the task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KM_PER_DEGREE = 111.32
_EPS = 1e-12
#: Height of flat edges that stand for everything below a box.
BELOW = -1e6
#: Boxes with at most so many edges are swept; those with up to MANY only if splitting them would
#: mostly copy edges; and no box is split more than DEEPEST times.
FEW, MANY, DEEPEST = 64, 2000, 16


def _ring_edges(xs, ys):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    if len(xs) < 3:
        return np.empty((0, 4))
    if xs[0] != xs[-1] or ys[0] != ys[-1]:
        xs, ys = np.append(xs, xs[0]), np.append(ys, ys[0])
    e = np.column_stack([xs[:-1], ys[:-1], xs[1:], ys[1:]])
    return e[(e[:, 0] != e[:, 2]) | (e[:, 1] != e[:, 3])]


def edges_in_box(edges, owner, x0, x1, y0, y1):
    """The edges that decide what lies inside a box, with their owners.

    Edges above the box are left out. Those below it count only through where they begin and end:
    ends that two edges of one owner share cancel, and flat edges far below join the others.
    """
    near = (np.minimum(edges[:, 0], edges[:, 2]) < x1) & (np.maximum(edges[:, 0], edges[:, 2]) > x0) & (edges[:, 0] != edges[:, 2])
    edges, owner = edges[near], owner[near]
    slope = (edges[:, 3] - edges[:, 1]) / (edges[:, 2] - edges[:, 0])
    xa, xb = np.clip(edges[:, 0], x0, x1), np.clip(edges[:, 2], x0, x1)
    ya, yb = edges[:, 1] + (xa - edges[:, 0]) * slope, edges[:, 1] + (xb - edges[:, 0]) * slope
    below, above = np.maximum(ya, yb) <= y0, np.minimum(ya, yb) >= y1
    ends, whose = np.concatenate([xa[below], xb[below]]), np.tile(owner[below], 2)
    order = np.lexsort((ends, whose))
    ends, whose = ends[order], whose[order]
    first = np.flatnonzero(np.append(True, (ends[1:] != ends[:-1]) | (whose[1:] != whose[:-1]))[:len(ends)])
    odd = first[np.diff(np.append(first, len(ends))) % 2 == 1]
    flat = np.full((len(odd) // 2, 4), BELOW)
    flat[:, 0], flat[:, 2] = ends[odd[0::2]], ends[odd[1::2]]
    kept = ~below & ~above
    return np.vstack([edges[kept], flat]), np.concatenate([owner[kept], whose[odd[0::2]]])


def _breakpoints(edges, x0, x1, y0, y1):
    """x values from x0 to x1 where the covered length may change slope."""
    found = [np.array([x0, x1]), edges[:, 0], edges[:, 2]]
    steep = np.unique(edges[edges[:, 1] != BELOW], axis=0)
    px, py, dx, dy = steep[:, 0], steep[:, 1], steep[:, 2] - steep[:, 0], steep[:, 3] - steep[:, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        for y in (y0, y1):
            t = (y - py) / dy
            found.append((px + t * dx)[(t > 0) & (t < 1)])
        rows = max(1, 1_000_000 // max(1, len(steep)))
        for k in range(0, len(steep), rows):  # crossings, a bounded number of pairs at a time
            ax, ay, ux, uy = (v[k:k + rows, None] for v in (px, py, dx, dy))
            cross = ux * dy - uy * dx
            t, u = ((px - ax) * dy - (py - ay) * dx) / cross, ((px - ax) * uy - (py - ay) * ux) / cross
            found.append((ax + t * ux)[(np.abs(cross) > _EPS**2) & (t > 0) & (t < 1) & (u > 0) & (u < 1)])
    return np.unique(np.clip(np.concatenate(found), x0, x1))


def _sweep(edges, owner, x0, x1, y0, y1):
    """(zone area, covered area) inside a box, slab by slab. Owner 0 is the zone."""
    order = np.argsort(owner, kind="stable")
    edges, owner = edges[order], owner[order]
    xs, n = _breakpoints(edges, x0, x1, y0, y1), len(edges)
    width, middle = np.diff(xs), (xs[:-1] + xs[1:]) / 2
    slope = (edges[:, 3] - edges[:, 1]) / (edges[:, 2] - edges[:, 0])
    rank = np.arange(n) - np.searchsorted(owner, owner)
    total = np.zeros(2)
    rows = max(1, 1_000_000 // n)
    for k in range(0, len(middle), rows):
        x = middle[k:k + rows, None]
        hit = (np.minimum(edges[:, 0], edges[:, 2]) < x) & (x < np.maximum(edges[:, 0], edges[:, 2]))
        y = np.where(hit, edges[:, 1] + (x - edges[:, 0]) * slope, np.inf)
        y = np.take_along_axis(y, np.lexsort((y, np.broadcast_to(owner, y.shape)), axis=-1), axis=1)
        turn = np.where(np.isfinite(y), 1 - 2 * (rank % 2), 0)  # every other edge of an owner leaves it again
        upward = np.argsort(y, axis=1)
        turn, whose = np.take_along_axis(turn, upward, axis=1), owner[upward]
        length = np.diff(np.clip(np.take_along_axis(y, upward, axis=1), y0, y1), axis=1, append=y1)
        inside = np.cumsum(turn * (whose == 0), axis=1) > 0
        covered = inside & (np.cumsum(turn * (whose > 0), axis=1) > 0)
        total += width[k:k + rows] @ np.column_stack([(length * inside).sum(axis=1), (length * covered).sum(axis=1)])
    return total


def _without_hidden(edges, owner, x0, x1):
    """Drop all other shapes where one fills the box."""
    fills = ((owner > 0) & (edges[:, 1] == BELOW) & (np.minimum(edges[:, 0], edges[:, 2]) <= x0)
             & (np.maximum(edges[:, 0], edges[:, 2]) >= x1) & (np.bincount(owner, minlength=1)[owner] == 1))
    if not fills.any():
        return edges, owner
    kept = owner == 0
    kept[np.argmax(fills)] = True
    return edges[kept], owner[kept]


def cell_areas(zone_edges, shape_edges, x0, x1, y0, y1):
    """(zone area, covered area) inside the cell, in squared degrees.

    ``zone_edges`` is one edge array (all rings of the zone); ``shape_edges``
    a list of edge arrays, one per shape.
    """
    parts = [zone_edges, *shape_edges]
    return measure_box(np.vstack(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts]), x0, x1, y0, y1)


def measure_box(edges, owner, x0, x1, y0, y1):
    """(zone area, covered area) inside a box. Edges of owner 0 bound the zone, others a shape each."""
    def inside(edges, owner, box):
        return *_without_hidden(*edges_in_box(edges, owner, *box), *box[:2]), box

    total, left = np.zeros(2), [(*inside(edges, owner, (x0, x1, y0, y1)), 0)]
    while left:
        edges, owner, box, depth = left.pop()
        if not (owner == 0).any():
            continue
        if len(edges) > FEW and depth < DEEPEST:
            x0, x1, y0, y1 = box
            x, y = (x0 + x1) / 2, (y0 + y1) / 2
            quarters = [inside(edges, owner, q) for q in ((x0, x, y0, y), (x, x1, y0, y), (x0, x, y, y1), (x, x1, y, y1))]
            if len(edges) > MANY or sum(len(q[0]) for q in quarters) < 1.5 * len(edges):
                left += [(*q, depth + 1) for q in quarters]
                continue
        total += _sweep(edges, owner, *box)
    return tuple(total)


def cut_rings(rings: DataFrame, cell: float) -> DataFrame:
    """The edges of each ring that matter in each grid cell: the first column of ``rings``, ``_cx``,
    ``_cy`` and ``edges`` as one flat array. A ring that fills a cell has one flat edge there."""
    name = rings.columns[0]

    def frame(rows):
        return pd.DataFrame(rows, columns=[name, "_cx", "_cy", "edges"])

    def cut(batches):
        for batch in batches:
            rows, size = [], 0
            for key, xs, ys in batch.itertuples(index=False):
                edges = _ring_edges(xs, ys)
                if not len(edges):
                    continue
                (left, low), (right, high) = (np.floor(f(edges.reshape(-1, 2), axis=0) / cell).astype(int) for f in (np.min, np.max))
                for cx in range(left, right + 1):
                    sides = cx * cell, (cx + 1) * cell
                    strip = edges_in_box(edges, np.zeros(len(edges), int), *sides, -np.inf, np.inf)
                    for cy in range(low, high + 1):
                        own, _ = edges_in_box(*strip, *sides, cy * cell, (cy + 1) * cell)
                        if len(own):
                            rows.append((key, cx, cy, own.ravel()))
                            size += len(own)
                    if size > 100_000:
                        yield frame(rows)
                        rows, size = [], 0
            yield frame(rows)

    return rings.select(name, "ring_lon", "ring_lat").mapInPandas(cut, f"{name} string, _cx int, _cy int, edges array<double>")


def overlay_area(zones: DataFrame, shapes: DataFrame, zone_id: str = "zone_id", shape_id: str = "shape_id",
                 cell: float = CELL_DEGREES) -> DataFrame:
    """Area of each zone and the part of it covered by the union of shapes.

    Returns ``zone_id, area_km2, covered_km2, covered_share``; zones touched
    by no shape get 0 covered. Each task measures one zone in one grid cell,
    so the work per task is bounded by the cell size, not by the zone.
    """
    zone_rings = zones.select(F.col(zone_id).cast("string").alias("zone_id"), "ring_lon", "ring_lat")
    known = F.col("ring_lon").isNotNull() & F.col("ring_lat").isNotNull()
    z = cut_rings(zone_rings.where(known), cell)
    s = cut_rings(shapes.where(known).select(F.col(shape_id).cast("string").alias("shape_id"), "ring_lon", "ring_lat"), cell)
    columns = ["zone_id", "_cx", "_cy", "shape_id", "edges"]
    zone_rows = (z.join(s.select("_cx", "_cy").distinct(), ["_cx", "_cy"], "left_semi")
                 .withColumn("shape_id", F.lit(None).cast("string")).select(columns))
    shape_rows = z.select("zone_id", "_cx", "_cy").distinct().join(s, ["_cx", "_cy"]).select(columns)
    rows = zone_rows.unionByName(shape_rows)
    size = cell

    def measure(pdf: pd.DataFrame) -> pd.DataFrame:
        cx, cy = int(pdf["_cx"].iloc[0]), int(pdf["_cy"].iloc[0])
        box = cx * size, (cx + 1) * size, cy * size, (cy + 1) * size
        whose = pd.factorize(pdf["shape_id"])[0] + 1  # the zone's own rows have no shape
        owner = np.repeat(whose, [len(e) // 4 for e in pdf["edges"]])
        area, covered = measure_box(np.concatenate(list(pdf["edges"])).reshape(-1, 4), owner, *box)
        scale = KM_PER_DEGREE * KM_PER_DEGREE * np.cos(np.radians((box[2] + box[3]) / 2))
        return pd.DataFrame({"zone_id": [pdf["zone_id"].iloc[0]], "area_km2": [area * scale],
                             "covered_km2": [covered * scale]})

    per_cell = rows.groupBy("zone_id", "_cx", "_cy").applyInPandas(
        measure, "zone_id string, area_km2 double, covered_km2 double")
    covered = per_cell.groupBy("zone_id").agg(F.sum("covered_km2").alias("covered_km2"))
    mid_lat = (F.array_min("ring_lat") + F.array_max("ring_lat")) / 2
    km2 = ring_area(F.col("ring_lon"), F.col("ring_lat")) * (KM_PER_DEGREE * KM_PER_DEGREE) * F.cos(F.radians(mid_lat))
    areas = zone_rings.groupBy("zone_id").agg(F.sum(km2).alias("area_km2"))
    return (areas.join(covered, "zone_id", "left")
            .select("zone_id", "area_km2", F.coalesce(F.col("covered_km2"), F.lit(0.0)).alias("covered_km2"))
            .withColumn("covered_share", F.try_divide(F.col("covered_km2"), F.col("area_km2"))))
