"""Publishing a run's warehouse and mart tables as a versioned release, and
reading dataset versions back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.session import checkpoint_dir
from gridledger.sources import release as R
from gridledger.sources import warehouse
from gridledger.sources.tables import read_table


def release_root(spark: SparkSession) -> str:
    """Releases live beside the shared checkpoint folder of the cluster
    (``spark.checkpoint.dir``)."""
    return checkpoint_dir(spark).rstrip("/") + "/releases"


def store_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the tables of one load, in the order given, in place of the previous ones, and return
    the number of rows that each holds."""
    written, _ = warehouse.store({name: warehouse.Table(rows) for name, rows in tables.items()})
    counts = [rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, rows in written.items()]
    return reduce(DataFrame.unionByName, counts)


def build_and_publish(spark: SparkSession, root: str, out_root: str, target: str = "dev",
                      version: str | None = None) -> DataFrame:
    """Build the warehouse and marts from the raw tables under ``root``,
    validate the warehouse, and publish everything under ``out_root``.

    The warehouse tables are written and checked first, and the marts built on them, so a
    failing run publishes nothing; the manifest row is written last.
    """
    from gridledger.plans import generators, queue, validation
    wh = queue.QueueWarehouse.load(spark, root)
    stored, _ = warehouse.store(validation.warehouse_tables(wh, root))
    wh.use(stored)
    history = stored["generator_history"]
    marts = {
        "county_clean_capacity": queue.build_county_clean_capacity(queue.build_long(wh, active_only=True)),
        "queue_projects_long": queue.build_long(wh),
        "generator_status_timeseries": generators.build_status_timeseries(history),
        "generator_transition_dates": generators.build_transition_dates(
            history, read_table(spark, root, "generator_changelog")),
        "latest_generators": generators.build_latest_generators(history, read_table(spark, root, "place_gazetteer")),
    }
    return R.publish_release({"warehouse": stored, "mart": marts}, out_root, version, target,
                             {"source": root})


def publish_release(spark: SparkSession, root: str, target: str = "dev") -> DataFrame:
    """Publish a release of the tables built from ``root`` and return its
    manifest rows with the row count of each written table."""
    out = release_root(spark)
    manifest = build_and_publish(spark, root, out, target)
    rows = manifest.collect()
    counts = [(r["layer"], r["table_name"], spark.read.parquet(r["path"]).count()) for r in rows]
    sizes = spark.createDataFrame(counts, "layer string, table_name string, n_rows long")
    return manifest.join(sizes, ["layer", "table_name"]).select(
        "version", "target", "layer", "table_name", "n_rows")


def scan_version(spark: SparkSession, root: str, version: str | None = None, after: str | None = None) -> DataFrame:
    """One version of the project snapshot dataset: a pinned snapshot file,
    else the first snapshot after a date, else the latest."""
    from gridledger.plans.snapshots import build_dated
    snaps = build_dated(read_table(spark, root, "project_snapshots"))
    if version is not None:
        return R.select_version(snaps, "source_file", version=version)
    if after is not None:
        return R.select_version(snaps, "report_date", after=F.lit(after).cast("timestamp_ntz"))
    return R.select_version(snaps, "report_date")
