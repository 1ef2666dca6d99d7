"""Restricted land on squares, and the queue balance against a plain count, on made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridledger.functions import vocab
from gridledger.operators.overlay import KM_PER_DEGREE
from gridledger.plans import land, queue


def square(x, y, size=1.0):
    x, y = float(x), float(y)
    return [x, x + size, x + size, x, x], [y, y, y + size, y + size, y]


def test_restricted_land(spark):
    counties = spark.createDataFrame(
        [("1", 1e10, *square(0, 0)), ("2", 0.0, *square(1, 0)), ("3", 1e6, *square(5, 5))],
        "county_id_fips string, land_area_m2 double, ring_lon array<double>, ring_lat array<double>")
    rows = [("tribal", *square(0.5, 0)), ("tribal", *square(0.5, 0)), ("protected", *square(0.25, 0, 0.5)),
            ("protected", None, None), ("intersection", *square(5, 5)), ("protected", *square(5, 5, 0.5))]
    shapes = spark.createDataFrame(rows, "kind string, ring_lon array<double>, ring_lat array<double>")
    got = {r.county_id_fips: r for r in land.build_restricted_land(counties, shapes).collect()}
    unit = KM_PER_DEGREE ** 2 * math.cos(math.radians(0.5))
    assert [got["1"][c] / unit for c in ("tribal_km2", "protected_km2", "restricted_km2")] == pytest.approx(
        [0.5, 0.25, 0.625], rel=1e-3)
    assert got["1"].restricted_frac == pytest.approx(0.625 * unit / 1e4, rel=1e-3)
    assert got["2"].restricted_frac is None and got["2"].protected_km2 == 0
    assert got["3"].tribal_km2 == 0 and got["3"].restricted_frac == 1


def test_queue_balance(spark):
    rng = random.Random(2)

    def day():
        return rng.choice([None, *(dt.datetime(2015 + rng.randrange(8), rng.randrange(1, 13), 3) for _ in range(6))])

    projects = [(f"p{k}", rng.choice(["active", "withdrawn", "operational", "suspended"]), day(), day(), day(), day())
                for k in range(80)]
    capacity = [(f"p{k}", r, rng.choice([None, 10.0, 25.0])) for k in range(80) for r in rng.sample(["Solar", "Coal", "Onshore Wind"], 2)]
    places = [(f"p{k}", c, 0.5) for k in range(80) for c in rng.sample(["a", "b", None], 2)]
    frames = [spark.createDataFrame(rows, kind) for rows, kind in (
        (projects, "project_id string, queue_status string, queue_date timestamp_ntz, proposed_completion_date timestamp_ntz, "
                   "actual_completion_date timestamp_ntz, withdrawn_date timestamp_ntz"),
        (capacity, "project_id string, resource string, capacity_mw double"),
        (places, "project_id string, county_id_fips string, share double"))]
    classes = dict(spark.createDataFrame([("Solar",), ("Coal",), ("Onshore Wind",)], "r string").select(
        "r", vocab.resource_class(F.col("r"))).collect())
    spells = {}
    for name, status, begin, proposed, actual, withdrawn in projects:
        end = {"withdrawn": withdrawn, "operational": actual or proposed}.get(status)
        if begin and (end is None or end >= begin):
            spells[name] = begin.year, end and end.year, status
    last = max(max(b, e or 0) for b, e, _ in spells.values())
    rows = [(c, classes[r], mw * share, *spells[p]) for p, r, mw in capacity for q, c, share in places
            if p == q and p in spells and mw and c]
    expected = {}
    for place in {row[:2] for row in rows}:
        mine = [row[2:] for row in rows if row[:2] == place]
        for year in range(min(b for _, b, *_ in mine), last + 1):
            def held(at):
                return sum(mw for mw, b, e, _ in mine if b <= at and (e is None or e > at))
            expected[*place, year] = (held(year - 1), sum(mw for mw, b, *_ in mine if b == year),
                                      *(sum(mw for mw, _, e, s in mine if e == year and s == status)
                                        for status in ("withdrawn", "operational")), held(year))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queue.build_queue_balance(*frames).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)
