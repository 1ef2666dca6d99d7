"""Warehouse and mart tables that are written, checked, and only then made visible.

A run writes its tables into a folder of their own. Null keys and broken rules are counted
while the rows are written; unique keys and references are checked on the written copies. Only
when every check has passed does one small file name the new version, which replaces the previous
one whole. After a failed run readers still find the version before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import quality
from gridledger.session import checkpoint_dir
from gridledger.sources.release import new_version

PUBLISHED = "_published"
#: Bytes of distinct values a column may have in a file of ``repeated_texts``; Parquet's default is 1 MB.
DICTIONARY_BYTES = 64 << 20
CHECKS = "check string, table_name string, violations long, passed boolean"


@dataclass(frozen=True)
class Table:
    """Rows to store, and what must hold for them.

    ``key`` columns are never null and unique together. ``references`` name for a column the table
    and column that hold its values; a null refers to nothing. ``rules`` are conditions on a row,
    which a null result does not break. With ``repeated_texts`` a long text that many rows share is
    stored once per file, and read without copying it for every row.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    rules: Mapping[str, Column] = field(default_factory=dict)
    repeated_texts: bool = False


def warehouse_root(spark: SparkSession) -> str:
    """Warehouse tables lie beside the other shared tables of the cluster."""
    return checkpoint_dir(spark).rstrip("/") + "/warehouse"


def _write(name: str, table: Table, path: str) -> list[tuple[str, str, int]]:
    """Write one table and count null keys and broken rules on the way."""
    options = {"parquet.dictionary.page.size": DICTIONARY_BYTES} if table.repeated_texts else {}
    broken = {rule: F.coalesce(~holds, F.lit(False)) for rule, holds in table.rules.items()}
    if table.key:
        broken["key_not_null"] = F.greatest(*[F.col(c).isNull() for c in table.key], F.lit(False))
    if not broken:
        table.rows.write.options(**options).parquet(path)
        return []
    seen = Observation()
    (table.rows.observe(seen, *[F.count_if(x).alias(check) for check, x in broken.items()])
     .write.options(**options).parquet(path))
    return [(f"{name}_{check}", name, seen.get[check]) for check in broken]


def _stored_checks(tables: Mapping[str, Table], written: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Repeated keys and dangling references of the written tables."""
    found = []
    for name, table in tables.items():
        if table.key:
            repeated = quality.duplicate_keys(written[name], table.key).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
            found.append(repeated.select(F.lit(f"{name}_key_unique"), F.lit(name), "n"))
        for column, (parent, theirs) in table.references.items():
            known = written[parent].select(F.col(theirs).alias(column))
            orphans = quality.orphans(written[name].select(column), known, [column]).agg(F.count(F.lit(1)).alias("n"))
            found.append(orphans.select(F.lit(f"{name}_{column}_known"), F.lit(name), "n"))
    return found


def store(tables: Mapping[str, Table], root: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the tables in the order given, parents first, check them, and make them visible together.

    Returns the written tables, and one row per check: ``check``, ``table_name``, ``violations`` and
    ``passed``. A failed check raises ``CheckFailed``, and the previous version stays in place.
    """
    spark = next(iter(tables.values())).rows.sparkSession
    root, version = (root or warehouse_root(spark)).rstrip("/"), new_version()
    paths = {name: f"{root}/{version}/{name}" for name in tables}
    counts = [row for name, table in tables.items() for row in _write(name, table, paths[name])]
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    later = None
    for part in _stored_checks(tables, written):
        later = part if later is None else later.union(part)
    counts += [tuple(row) for row in later.collect()] if later is not None else []
    checks = spark.createDataFrame([(*row, row[2] == 0) for row in counts], CHECKS)
    failed = [f"{check} ({n})" for check, _, n in counts if n]
    if failed:
        raise quality.CheckFailed("checks failed: " + ", ".join(failed))
    spark.createDataFrame([(version, name, path) for name, path in paths.items()],
                          "version string, table_name string, path string").coalesce(1).write.mode("append").parquet(
        f"{root}/{PUBLISHED}")
    return written, checks


def store_mart(name: str, rows: DataFrame, repeated_texts: bool = False) -> DataFrame:
    """Write a mart table in place of its previous version, and continue from the written copy."""
    return store({name: Table(rows, repeated_texts=repeated_texts)})[0][name]


def read_stored(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The visible version of a stored table."""
    root = (root or warehouse_root(spark)).rstrip("/")
    latest = (spark.read.parquet(f"{root}/{PUBLISHED}").where(F.col("table_name") == name)
              .agg(F.max_by("path", "version")).first()[0])
    if latest is None:
        raise LookupError(f"no stored table {name!r}")
    return spark.read.parquet(latest)
