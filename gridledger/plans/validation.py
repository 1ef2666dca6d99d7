"""Warehouse validation: key, reference and domain checks over the tables of one run, made before
the run's tables become visible."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridledger.plans import census, generators, queue, snapshots
from gridledger.sources import warehouse
from gridledger.sources.tables import read_table


def warehouse_tables(queued: queue.QueueWarehouse, root: str) -> dict[str, warehouse.Table]:
    """All warehouse tables of one run. Every county that a table names is in the county table."""
    spark = queued.raw.sparkSession
    shapes, gazetteer = read_table(spark, root, "county_shapes"), queued.gazetteer
    tables = {
        **census.dimension_tables(shapes, gazetteer), **queued.tables(),
        **generators.history_tables(generators.load_history(spark, root)),
        **snapshots.project_tables(read_table(spark, root, "project_snapshots"), gazetteer, shapes),
    }
    for name in ("queue_locations", "generator_history", "snapshot_projects"):
        known = {**tables[name].references, "county_id_fips": ("counties", "county_id_fips")}
        tables[name] = replace(tables[name], references=known)
    return tables


def warehouse_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse tables and check them; returns the checks. Any failed check fails the run,
    and the tables of the run before it stay visible."""
    return warehouse.store(warehouse_tables(queue.QueueWarehouse.load(spark, root), root))[1]
