"""Cases that shared operators once got wrong, on rows made up for the tests."""

import datetime as dt
import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.functions import rules
from gridledger.functions.text import format_fixed
from gridledger.operators.geometry import relation
from gridledger.operators.quality import CheckFailed, raise_on_failures
from gridledger.operators.relational import allocate_by_share, assign_sequential_ids
from gridledger.plans.queue import build_projects_wide
from gridledger.session import checkpoint_dir, report_rows
from gridledger.sources.contracts import floor_to_millis


def test_ids_stay_unique_with_more_columns(spark):
    df = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    got = assign_sequential_ids(df, "k", offset=5).agg(
        F.count_distinct("seq_id").alias("n"), F.min("seq_id").alias("low"), F.max("seq_id").alias("high")).first()
    assert tuple(got) == (1_000_000, 5, 1_000_004)


def test_unknown_share_is_not_the_whole(spark):
    assets = spark.createDataFrame([(1, 10.0), (2, 20.0)], "plant long, mw double")
    owners = spark.createDataFrame([(1, "a", None), (1, "b", 0.5)], "plant long, owner string, share double")
    got = allocate_by_share(assets, owners, "plant", "owner", "share", ["mw"]).select("plant", "owner", "mw").collect()
    assert {tuple(r) for r in got} == {(1, "a", None), (1, "b", 5.0), (2, None, 20.0)}


def test_equal_polygons_contain_each_other():
    xs, ys = np.array([0.0, 1, 1, 0, 0]), np.array([0.0, 0, 1, 1, 0])
    assert relation(xs, ys, xs, ys) == "contains"
    assert relation(xs, ys, xs + 1, ys) == "touches"


def test_millis_are_floored_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 does not exist on this day in New York
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.123456' AS t")
        assert df.select(floor_to_millis(F.col("t"))).first()[0] == dt.datetime(2024, 3, 10, 2, 30, 0, 123000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_format_keeps_null(spark):
    df = spark.createDataFrame([(1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(format_fixed(F.col("x"))).collect()] == ["1.500", None]


def test_far_height_rule_is_a_ban(spark):
    rows = [("wind", "height", "meters", 1600.0), ("solar", "height", "meters", 229.0), ("wind", "water", "meters", 1600.0),
            ("solar", "highways", "meters", 300.0), ("wind", "height", "meters", 1599.0)]
    df = spark.createDataFrame(rows, "e string, t string, u string, m double")
    got = df.select(rules.ban_flags(*(F.col(c) for c in ("e", "t", "u", "m", "m")))["is_ban"]).collect()
    assert [r[0] for r in got] == [True, True, False, False, False]


def test_all_failed_checks_are_named(spark):
    checks = spark.range(30).select(F.concat(F.lit("c"), "id").alias("check"), F.lit(False).alias("passed"))
    with pytest.raises(CheckFailed) as e:
        raise_on_failures(checks)
    assert all(f"c{k}" in str(e.value) for k in range(30))


def test_every_wide_project_is_output_or_reported(spark, caplog):
    long = spark.createDataFrame(
        [("p", "Solar", 5.0, "01001"), ("q", None, 7.0, "01001"), ("r", None, None, None),
         *(("s", x, 1.0, "01001") for x in ("Coal", "Oil", "Hydro"))],
        "project_id string, resource string, capacity_mw double, county_id_fips string")
    wide, over = build_projects_wide(long)
    got = {r.project_id: (r.resource_1, r.capacity_mw_1) for r in wide.collect()}
    assert got == {"p": ("Solar", 5.0), "q": (None, 7.0), "r": (None, None)}
    assert [r.project_id for r in over.collect()] == ["s"]
    with caplog.at_level(logging.WARNING, "gridledger"):
        report_rows(over, "projects need a third slot")
    assert "1 projects need a third slot" in caplog.text


def test_unset_folder_is_an_error_on_a_cluster():
    class Session:
        class conf:
            get = staticmethod(lambda *a: None)

        class sparkContext:
            master = "spark://host:7077"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session)


def test_reconciled_locations_keep_a_small_plan(spark):
    from gridledger.plans import snapshots
    latest = spark.createDataFrame(
        [(1, "Onshore", "Iowa", "Adair", 0.5, 0.5), (2, "Onshore", "Iowa", "", 0.5, 0.5), (3, "Onshore", "Iowa", "Adair;Clay", 9.0, 9.0)],
        "proj_id long, PhaseType string, States string, Counties string, Latitude double, Longitude double")
    gazetteer = spark.createDataFrame(
        [("19", "Iowa", "IA", "Adair County", "county", "Adair County", "19001"), ("19", "Iowa", "IA", "Iowa", "state", None, None)],
        "state_id_fips string, state_name string, state_abbrev string, place_name string, place_type string, "
        "county_name string, county_id_fips string")
    shapes = spark.createDataFrame([("19003", [0.0, 1.0, 1.0, 0.0, 0.0], [0.0, 0.0, 1.0, 1.0, 0.0])],
                                   "county_id_fips string, ring_lon array<double>, ring_lat array<double>")
    found = snapshots.build_reconciled(latest, gazetteer, shapes)
    assert {r.proj_id: (r.county_id_fips, r.latitude) for r in found.collect()} == {
        1: ("19001", 0.5), 2: ("19003", 0.5), 3: ("19001", None)}
    # projects and names are read for the rows and for their points, and the shapes once
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() <= 5


def test_regions_and_places_go_to_the_rows(spark):
    from gridledger.plans.generators import build_history
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "a", day, None, "OP", 1.0, "Iowa", "Adair", None, "MISO ", "MISO"), (2, "a", day, None, "OP", 1.0, "IA", None, "19003", "MISO", None),
            (3, "a", day, None, "OP", 1.0, None, None, None, None, None)]
    changelog = spark.createDataFrame(rows, "plant_id_eia long, generator_id string, report_date timestamp_ntz, valid_until_date timestamp_ntz, "
                                      "operational_status_code string, capacity_mw double, state string, county string, county_id_fips string, "
                                      "balancing_authority_code_eia string, iso_rto_code string")
    gazetteer = spark.createDataFrame([("19", "Iowa", "IA", "Adair County", "county", "Adair County", "19001")],
                                      "state_id_fips string, state_name string, state_abbrev string, place_name string, place_type string, "
                                      "county_name string, county_id_fips string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        history = build_history(changelog, gazetteer)
        assert {r.plant_id_eia: (r.county_id_fips, r.iso_region) for r in history.collect()} == {
            1: ("19001", "MISO"), 2: ("19003", "MISO"), 3: (None, None)}
        # a join by a few authorities or counties would gather most rows in a few tasks
        assert "SortMergeJoin" not in history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_status_series_writes_only_what_it_reads(spark, sf0001, monkeypatch):
    from gridledger.plans import generators
    written, write = [], generators.materialize
    monkeypatch.setattr(generators, "materialize", lambda df: written.append(df.columns) or write(df))
    assert generators.generator_status_timeseries_mart(spark, sf0001).count() > 0
    assert written[-1] == [*generators.GENERATOR_KEY, "valid_until_date", "status_code", "capacity_mw"]
