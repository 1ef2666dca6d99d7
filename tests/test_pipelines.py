"""Warehouse and mart jobs: invariants on the sample tables and the odd
tables (nulls, repeated rows, repeated keys)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridledger.plans import generators, queue, snapshots, validation
from gridledger.streaming import queue_feed


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def warehouse(spark, sf001):
    return queue.QueueWarehouse.load(spark, sf001)


def test_projects_key_and_children(warehouse):
    p = warehouse.projects
    assert p.count() == p.select("project_id").distinct().count()
    assert warehouse.locations.join(p, "project_id", "left_anti").count() == 0
    assert warehouse.capacity.join(p, "project_id", "left_anti").count() == 0
    assert p.where(~F.col("queue_status").isin("active", "withdrawn", "operational", "suspended")).count() == 0


def test_shares_sum_to_one(warehouse):
    sums = warehouse.locations.groupBy("project_id").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_dedupe_is_idempotent(spark, warehouse):
    once = warehouse.survivors
    raw = warehouse.raw.join(once.select("project_id"), "project_id", "left_semi")
    twice = queue.build_dedupe(raw, warehouse.resolved.join(once.select("project_id"), "project_id", "left_semi"))
    assert sorted(r.project_id for r in twice.collect()) == sorted(r.project_id for r in once.collect())


def test_readiness_only_for_active(warehouse):
    p = warehouse.projects
    assert p.where((F.col("queue_status") != "active") & F.col("is_actionable").isNotNull()).count() == 0
    assert p.where((F.col("queue_status") == "active") & F.col("is_actionable").isNull()).count() == 0


def test_flagship_total_is_sum_of_parts(spark, sf001):
    mart = queue.county_clean_capacity_mart(spark, sf001)
    assert mart.count() == mart.select("county_id_fips").distinct().count()
    parts = F.coalesce("solar_mw", F.lit(0.0)) + F.coalesce("onshore_wind_mw", F.lit(0.0)) + \
        F.coalesce("battery_storage_mw", F.lit(0.0))
    assert mart.where(F.col("total_mw").isNotNull() & (F.abs(F.col("total_mw") - parts) > 1e-6)).count() == 0


def test_flagship_matches_long_mart(spark, sf001, warehouse):
    long = queue.build_long(warehouse, active_only=True)
    solar = (long.where((F.col("resource") == "Solar") & F.col("county_id_fips").isNotNull())
             .agg(F.sum(F.col("capacity_mw") * F.col("share"))).first()[0])
    mart = queue.build_county_clean_capacity(long)
    assert mart.agg(F.sum("solar_mw")).first()[0] == pytest.approx(solar)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = queue._raw(spark, sf001)
    gaz = queue._gazetteer(spark, sf001)
    a = queue.build_dedupe(raw, queue.located_rows(raw, gaz))
    shuffled = raw.repartition(7, "ingested_at")
    b = queue.build_dedupe(shuffled, queue.located_rows(shuffled, gaz))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_changelog_reproduces_every_snapshot(spark, sf001):
    snaps = snapshots._snapshots(spark, sf001)
    keyed = snapshots.keyed_snapshots(snaps)
    log = snapshots.build_changelog(snaps)
    # each snapshot row is covered by the version valid at its date
    j = keyed.alias("k").join(log.alias("v"), (F.col("k.proj_id") == F.col("v.proj_id"))
                              & (F.col("k.report_date") >= F.col("v.report_date"))
                              & (F.col("v.valid_until_date").isNull()
                                 | (F.col("k.report_date") < F.col("v.valid_until_date"))))
    assert j.count() == keyed.count()
    assert j.where(~F.col("k.Status").eqNullSafe(F.col("v.Status"))).count() == 0


def test_status_timeseries_is_dense(spark, sf001):
    ts = generators.generator_status_timeseries_mart(spark, sf001)
    n_gen = generators.load_history(spark, sf001).select("plant_id_eia", "generator_id").distinct().count()
    assert ts.count() == n_gen * 36
    assert ts.select("period_end").distinct().count() == 36


def test_warehouse_validation_passes(spark, sf001):
    checks = validation.warehouse_validation(spark, sf001).collect()
    assert all(r.passed for r in checks), [r for r in checks if not r.passed]


def test_stream_equals_batch_with_late_and_repeated_rows(spark, sf0001):
    raw = queue._raw(spark, sf0001)
    gaz = queue._gazetteer(spark, sf0001)
    feed = tempfile.mkdtemp(prefix="gridledger-feed-")
    state = tempfile.mkdtemp(prefix="gridledger-state-")
    rows = raw.orderBy(F.col("ingested_at").desc())
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    # arrival order is the reverse of ingestion time: every file holds late rows
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(feed, f"part={i}"))
    raw.limit(20).write.parquet(os.path.join(feed, "part=repeat"))
    q = queue_feed.start_upsert_stream(spark, feed, state, gaz, max_files_per_trigger=2)
    q.awaitTermination()
    streamed = queue_feed.latest_projects(spark, state).drop("version")
    batch = queue.QueueWarehouse(raw, gaz).projects_full.select(*queue_feed.PROJECT_COLUMNS)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
