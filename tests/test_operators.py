"""Operators on small rows built here, checked against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridledger.operators import cleaning, geometry, relational, temporal
from gridledger.operators.quality import category_drift, diff_tables, transition_matrix
from gridledger.plans import queue
from gridledger.sources import pages

D = dt.datetime


def test_keep_best_per_key_nulls_lose_and_null_keys_group(spark):
    rows = [("a", "k1", D(2020, 1, 1), 3), ("b", "k1", D(2021, 1, 1), 1), ("c", "k1", None, 9),
            ("d", None, None, 1), ("e", None, D(2019, 1, 1), 0), ("f", "k2", D(2020, 1, 1), 5),
            ("g", "k2", D(2020, 1, 1), 5)]
    df = spark.createDataFrame(rows, "id string, k string, d timestamp_ntz, r int")
    got = {r.k: r.id for r in relational.keep_best_per_key(df, ["k"], ["d", "r"], ["id"]).collect()}
    assert got == {"k1": "b", None: "e", "k2": "f"}


def test_equal_shares_sum_to_one(spark):
    rows = [("p1", "a"), ("p1", "a"), ("p1", None), ("p2", "b")]
    df = spark.createDataFrame(rows, "project_id string, county string")
    out = relational.allocate_equal_shares(df, "project_id")
    sums = {r.project_id: r.s for r in out.groupBy("project_id").agg(F.sum("share").alias("s")).collect()}
    assert sums == pytest.approx({"p1": 1.0, "p2": 1.0})
    assert out.count() == 4


def test_sequential_ids_are_dense(spark):
    ids = [f"id-{random.Random(i).randint(0, 10**9):010d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "project_id string")
    out = relational.assign_sequential_ids(df, "project_id", offset=7, buckets=8).collect()
    got = {r.project_id: r.seq_id for r in out}
    assert [got[i] for i in sorted(ids)] == list(range(7, 507))


def test_asof_nearest_matches_brute_force(spark):
    rng = random.Random(3)
    left = [(rng.randint(1, 3), D(2020, rng.randint(1, 12), 1), f"l{i}") for i in range(60)]
    left.append((9, D(2020, 1, 1), "no-candidates"))
    left.append((1, None, "no-time"))
    right = sorted({(rng.randint(1, 3), D(2020, rng.randint(1, 12), 1)) for _ in range(12)})
    right = [(k, t, f"s{k}-{t.month}") for k, t in right]
    ldf = spark.createDataFrame(left, "k int, t timestamp_ntz, tag string")
    rdf = spark.createDataFrame(right, "k int, t timestamp_ntz, status string")
    got = {(r.k, r.t, r.tag): (r.m, r.status) for r in
           temporal.asof_join_nearest(ldf, rdf, "k", "t", "m").collect()}
    for k, t, tag in left:
        cands = [(abs((t - rt).total_seconds()), rt, s) for rk, rt, s in right if rk == k] if t else []
        if not cands:
            assert got[(k, t, tag)] == (None, None)
            continue
        best = min(cands, key=lambda c: (c[0], c[1]))
        assert got[(k, t, tag)] == (best[1], best[2])


def test_asof_nearest_deals_large_tables_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(temporal, "ASOF_TASK_ROWS", 10, raising=False)
    left = spark.createDataFrame([(k % 30, D(2020, 1 + k % 12, 1)) for k in range(120)], "k int, t timestamp_ntz")
    right = spark.createDataFrame([(k, D(2020, 6, 1), "s") for k in range(30)], "k int, t timestamp_ntz, status string")
    got = temporal.asof_join_nearest(left, right.hint("merge"), "k", "t", "m")
    assert got.where("m = timestamp_ntz'2020-06-01' and status = 's'").count() == 120
    assert got.rdd.getNumPartitions() == 12


def test_interval_period_ends_matches_brute_force(spark):
    rows = [("a", D(2020, 1, 1), D(2020, 9, 30)), ("b", D(2020, 4, 1), None), ("c", D(2020, 2, 1), D(2020, 2, 28)),
            ("d", D(2021, 3, 1), D(2021, 3, 31))]
    df = spark.createDataFrame(rows, "id string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.id, r.period_end) for r in temporal.interval_period_ends(df, "s", "e").collect())
    ends = [dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30), dt.date(2020, 12, 31),
            dt.date(2021, 3, 31)]
    t1 = dt.date(2021, 3, 1)
    expected = sorted((i, q) for i, s, e in rows for q in ends
                      if s.date() <= q <= t1 and (e is None or q <= e.date()))
    assert got == expected


def test_snapshot_changelog_a_b_a(spark):
    rows = [(1, D(2020, 1, 1), "A"), (1, D(2020, 4, 1), "A"), (1, D(2020, 7, 1), "B"), (1, D(2020, 10, 1), "A"),
            (2, D(2020, 4, 1), None), (2, D(2020, 7, 1), None)]
    df = spark.createDataFrame(rows, "proj_id long, report_date timestamp_ntz, status string")
    got = sorted((r.proj_id, r.report_date, r.status, r.valid_until_date)
                 for r in temporal.snapshot_changelog(df, "proj_id", "report_date").collect())
    assert got == [(1, D(2020, 1, 1), "A", D(2020, 7, 1)), (1, D(2020, 7, 1), "B", D(2020, 10, 1)),
                   (1, D(2020, 10, 1), "A", None), (2, D(2020, 4, 1), None, None)]


def test_rolling_mean_needs_full_frame(spark):
    rows = [(1, i, float(i) if i != 3 else None) for i in range(12)]
    df = spark.createDataFrame(rows, "p int, t int, v double")
    got = {r.t: r.m for r in temporal.rolling_mean(df, ["p"], "t", "v", 10, "m").collect()}
    assert all(got[i] is None for i in range(9))
    assert got[9] == pytest.approx(sum(x for x in range(10) if x != 3) / 9)


CONCAVE = ([0.0, 4.0, 4.0, 2.0, 0.0, 0.0], [0.0, 0.0, 4.0, 1.0, 4.0, 0.0])


def test_polygon_relations(spark):
    def sq(x0, y0, s):
        x0, y0, s = float(x0), float(y0), float(s)
        return [x0, x0 + s, x0 + s, x0, x0], [y0, y0, y0 + s, y0 + s, y0]

    rows = [("a", *sq(0, 0, 2)), ("b", *sq(2, 0, 2)), ("c", *sq(0.5, 0.5, 1)), ("d", *sq(1, 1, 2)),
            ("e", *sq(10, 10, 1))]
    df = spark.createDataFrame(rows, "id string, ring_lon array<double>, ring_lat array<double>")
    got = {(r.left_id, r.right_id): r.relation for r in geometry.polygon_relations(df, "id").collect()}
    assert got[("a", "b")] == "touches"
    assert got[("a", "c")] == "contains"
    assert got[("a", "d")] == "overlaps"
    assert ("a", "e") not in got
    shrunk = {(r.left_id, r.right_id) for r in geometry.polygon_relations(df, "id", shrink=0.98).collect()}
    assert ("a", "b") not in shrunk and ("a", "c") in shrunk


def test_apply_overrides_and_patch(spark):
    base = spark.createDataFrame([("p1", 10.0, "u1"), ("p2", 20.0, "u2")], "project_id string, mw double, u string")
    fixes = spark.createDataFrame([("p1", 1.0, None), ("p9", 5.0, "new")], "project_id string, mw double, u string")
    got = {r.project_id: (r.mw, r.u, r.from_fix) for r in cleaning.apply_overrides(base, fixes, ["project_id"]).collect()}
    assert got == {"p1": (1.0, "u1", True), "p2": (20.0, "u2", False), "p9": (5.0, "new", True)}
    no_insert = cleaning.apply_overrides(base, fixes, ["project_id"], insert=False)
    assert no_insert.count() == 2
    patched = cleaning.patch_values(base, F.col("u") == "u2", {"u": F.lit("U2")}, expected=1)
    assert sorted(r.u for r in patched.collect()) == ["U2", "u1"]
    with pytest.raises(cleaning.PatchCountMismatch):
        cleaning.patch_values(base, F.col("u") == "u2", {"u": F.lit("U2")}, expected=2)


def test_release_comparisons(spark):
    old = spark.createDataFrame([("a", "Online", 1.0), ("b", None, 2.0), ("c", "Announced", 3.0)],
                                "k string, s string, mw double")
    new = spark.createDataFrame([("a", "Online", 1.5), ("b", None, 2.0), ("d", "Online", 4.0)],
                                "k string, s string, mw double")
    drift = {r.status: (r.old_n, r.new_n, r.rel_change) for r in category_drift(old, new, "s", "status").collect()}
    assert drift == {"Online": (1, 2, 0.5), None: (1, 1, 0.0), "Announced": (1, 0, None)}
    diff = {(r.k, r.side, r.column_name) for r in diff_tables(old, new, ["k"], ["s", "mw"]).collect()}
    assert diff == {("a", "both", "mw"), ("c", "old", None), ("d", "new", None)}
    tm = {(r.old_status, r.new_status): r.n_generators
          for r in transition_matrix(old, new, ["k"], "s", "mw").collect()}
    assert tm == {("Online", "Online"): 1, (None, None): 1, ("Announced", None): 1, (None, "Online"): 1}
    keys = {r.k: r.membership for r in relational.compare_key_sets(old, new, "k").collect()}
    assert keys == {"a": "both", "b": "both", "c": "old_only", "d": "new_only"}


def _paragraphs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, pos long, style string, text string")


def test_html_records(spark):
    # made-up page for the test, with an unclosed paragraph and a block without heading
    html = ('<html><body><div class="state-block" id="st-aa"><h3>Alpha</h3>'
            '<p><strong>Permitting Authority:</strong> state <p><strong>Description:</strong> text one</p>'
            '<p><a href="https://example.org/a">Statute</a></p></div>'
            '<div class="state-block" id="st-bb"><p><strong>Permitting Authority:</strong> Hybrid</p></div>'
            '</body></html>')
    df = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    got = sorted(tuple(r) for r in pages.extract_html_records(df).collect())
    assert got == [(1, "Alpha", "state", "text one", "https://example.org/a", []),
                   (1, "st-bb", "Hybrid", None, None, [])]
    other = html.replace("Description:", " Notes: ").replace("<h3>", "<strong>Fee</strong><h3>")
    df = spark.createDataFrame([(1, "u", other)], "page_id long, url string, html string")
    got = sorted(tuple(r) for r in pages.extract_html_records(df).collect())
    assert got == [(1, "Alpha", "state", None, "https://example.org/a", ["Fee", "Notes:"]),
                   (1, "st-bb", "Hybrid", None, None, [])]


def test_lifecycle_spells(spark):
    rows = [("a", "active", D(2020, 1, 1), None, None, None), ("w", "withdrawn", D(2020, 1, 1), None, None, D(2021, 1, 1)),
            ("o", "operational", D(2019, 1, 1), D(2022, 1, 1), None, None),
            ("x", "withdrawn", None, None, None, D(2021, 1, 1))]
    df = spark.createDataFrame(rows, "project_id string, queue_status string, queue_date timestamp_ntz, "
                               "proposed_completion_date timestamp_ntz, actual_completion_date timestamp_ntz, "
                               "withdrawn_date timestamp_ntz")
    got = sorted(tuple(r) for r in queue.build_lifecycle(df).collect())
    assert got == [("a", "new", D(2020, 1, 1), None), ("o", "new", D(2019, 1, 1), D(2022, 1, 1)),
                   ("o", "operational", D(2022, 1, 1), None), ("w", "new", D(2020, 1, 1), D(2021, 1, 1)),
                   ("w", "withdrawn", D(2021, 1, 1), None), ("x", "withdrawn", D(2021, 1, 1), None)]


def test_carry_forward_matches_running_window(spark):
    from pyspark.sql import Window
    rng = random.Random(7)
    rows = []
    for doc in ["hot", "cold", None]:
        n = 400 if doc == "hot" else 30
        for pos in range(n):
            v = rng.choice([None, None, None, f"{doc}-{pos}"])
            rows.append((doc, pos, v))
    df = spark.createDataFrame(rows, "doc string, pos long, v string")
    w = Window.partitionBy("doc").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.doc, r.pos): r.last for r in
            df.select("doc", "pos", F.last("v", ignorenulls=True).over(w).alias("last")).collect()}
    for block in (7, 64, 10_000):
        got = temporal.carry_forward(df, ["doc"], "pos", {"last": F.col("v")}, block=block)
        assert {(r.doc, r.pos): r.last for r in got.collect()} == want
        assert got.columns == ["doc", "pos", "v", "last"]


def test_projects_wide_against_brute_force(spark):
    rows = [
        ("p1", "Solar", 100.0, "01001"), ("p1", "Solar", 100.0, "01003"), ("p1", "Battery Storage", 20.0, "01001"),
        ("p1", "Battery Storage", 20.0, "01003"), ("p1", "Onshore Wind", 100.0, "01001"),
        ("p2", "Natural Gas", None, "01001"), ("p2", "Solar", 5.0, None), ("p2", None, 3.0, "01001"),
        ("p3", "Solar", 1.0, "01001"), ("p3", "Solar", 1.0, "01003"), ("p3", "Solar", 1.0, "01005"),
        ("p4", "Battery Storage", None, "01001"), ("p4", "Battery Storage", 7.0, "01001"),
        ("p5", "Solar", 2.0, "01001"), ("p5", "Onshore Wind", 3.0, "01001"), ("p5", "Hydro", 1.0, "01001"),
    ]
    long = spark.createDataFrame(rows, "project_id string, resource string, capacity_mw double, county_id_fips string")
    wide, overflow = queue.build_projects_wide(long)

    def brute(pid):
        mine = [r for r in rows if r[0] == pid]
        gen = sorted({(r[1], r[2]) for r in mine if r[1] != "Battery Storage" and r[1:3] != (None, None)},
                     key=lambda t: (t[1] is None, -(t[1] or 0), t[0] or ""))
        store = {(r[1], r[2]) for r in mine if r[1] == "Battery Storage"}
        known = [mw for _, mw in store if mw is not None]
        cty = sorted({r[3] for r in mine if r[3] is not None})
        slot = lambda xs, i: xs[i] if i < len(xs) else (None, None)
        return (len(gen), len(cty), (pid, *slot(gen, 0), *slot(gen, 1), sum(known) if known else None,
                                     cty[0] if cty else None, cty[1] if len(cty) > 1 else None))

    want_wide, want_over = set(), set()
    for pid in sorted({r[0] for r in rows}):
        n_gen, n_cty, row = brute(pid)
        if n_gen > 2 or n_cty > 2:
            want_over.add(pid)
        else:
            want_wide.add(row)
    assert set(map(tuple, wide.collect())) == want_wide
    assert {r.project_id for r in overflow.collect()} == want_over == {"p2", "p3", "p5"}
