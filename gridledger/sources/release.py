"""Versioned releases: write a run's tables under a version, publish it to a
target (dev or prod) through a manifest, and read a chosen version back.

A release is visible only once its manifest row is written, after all its
tables; readers resolve versions through the manifest, so a failed or
partial run is never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
TARGETS = ("dev", "prod")


def new_version() -> str:
    """A sortable, unique version name: UTC time in microseconds plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_release(tables: dict[str, dict[str, DataFrame]], root: str, version: str) -> DataFrame:
    """Write ``{layer: {name: df}}`` as Parquet under ``root/version/layer/name``;
    returns (layer, table_name, path) rows."""
    rows = []
    for layer, named in tables.items():
        for name, df in named.items():
            path = f"{root.rstrip('/')}/{version}/{layer}/{name}"
            df.write.mode("overwrite").parquet(path)
            rows.append((layer, name, path))
    spark = next(iter(next(iter(tables.values())).values())).sparkSession
    return spark.createDataFrame(rows, "layer string, table_name string, path string")


def publish_release(tables: dict[str, dict[str, DataFrame]], root: str, version: str | None = None,
                    target: str = "dev", metadata: dict[str, str] | None = None) -> DataFrame:
    """Write the tables, then append one manifest row per table naming the
    version and target. Returns the manifest rows of this release."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}")
    version = version or new_version()
    written = write_release(tables, root, version)
    meta = ";".join(f"{k}={v}" for k, v in sorted((metadata or {}).items()))
    manifest = written.select(F.lit(version).alias("version"), F.lit(target).alias("target"),
                              "layer", "table_name", "path", F.current_timestamp().alias("published_at"),
                              F.lit(meta).alias("metadata"))
    manifest.write.mode("append").parquet(f"{root.rstrip('/')}/{MANIFEST}")
    return manifest


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{MANIFEST}")


def resolve_version(manifest: DataFrame, target: str | None = None, version: str | None = None) -> str | None:
    """The pinned version if given, else the latest published to ``target``."""
    m = manifest
    if target:
        m = m.where(F.col("target") == target)
    if version:
        m = m.where(F.col("version") == version)
    row = m.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_release_table(spark: SparkSession, root: str, layer: str, name: str, target: str = "prod",
                       version: str | None = None) -> DataFrame:
    """Read one table of the chosen release (pinned version, else the latest
    of ``target``)."""
    manifest = read_manifest(spark, root)
    v = resolve_version(manifest, target, version)
    if v is None:
        raise LookupError(f"no release for target {target!r}")
    return spark.read.parquet(f"{root.rstrip('/')}/{v}/{layer}/{name}")


def select_version(df: DataFrame, version_col: str, version=None, after=None) -> DataFrame:
    """Rows of one version of a versioned table: the pinned ``version`` if
    given, else the first version strictly after ``after`` if given, else the
    latest. The choice is one aggregate; the filter pushes down to the scan
    (and prunes partitions when the table is partitioned by version)."""
    if version is not None:
        return df.where(F.col(version_col) == F.lit(version))
    if after is not None:
        pick = df.where(F.col(version_col) > F.lit(after)).agg(F.min(version_col).alias("_v"))
    else:
        pick = df.agg(F.max(version_col).alias("_v"))
    return df.join(F.broadcast(pick), F.col(version_col) == F.col("_v"), "left_semi")
