"""Readers for delimited text and JSON record files, and parameterised SQL
over named tables.

Schemas are declared, never inferred: codes such as ``01001`` stay text,
and the scan can prune columns before any row is parsed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
             columns: Sequence[str] | None = None) -> DataFrame:
    """Read CSV (``sep=","``) or TSV (``sep="\\t"``) files with a header row.

    Every column takes its declared type; a value that does not fit becomes
    null (``PERMISSIVE`` mode) instead of failing the scan. ``columns``
    keeps a subset, which the scan prunes.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
          .option("enforceSchema", False).schema(schema).csv(path))
    return df.select(*columns) if columns else df


def scan_json_records(spark: SparkSession, path: str, fields: T.StructType | str) -> DataFrame:
    """Read files that each hold a JSON array of records shaped
    ``{"id": ..., "fields": {...}}`` and lift ``fields`` to columns.

    Absent fields are null. ``id`` is kept as ``record_id``.
    """
    if isinstance(fields, str):
        fields = T._parse_datatype_string(fields)
    record = T.StructType([T.StructField("id", T.StringType()), T.StructField("fields", fields)])
    df = spark.read.option("multiLine", True).schema(record).json(path)
    return df.select(F.col("id").alias("record_id"), "fields.*")


def query_tables(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                 params: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL over named DataFrames with named parameters.

    ``tables`` are referenced in the text as ``{name}``; ``params`` as
    ``:name``. Values are bound, never spliced into the text.
    """
    return spark.sql(sql, args=dict(params or {}), **tables)


def write_tables(tables: Mapping[str, DataFrame], root: str, order: Sequence[str] | None = None) -> dict[str, str]:
    """Write each table as Parquet under ``root/<name>``, parents before
    children when ``order`` lists them, and return the paths.

    An existing path is an error, never overwritten: a run writes into a
    fresh folder (a new version) and publishes it only when every table is
    written.
    """
    names = list(order) if order else list(tables)
    missing = [n for n in tables if n not in names]
    paths = {}
    for name in names + missing:
        path = f"{root.rstrip('/')}/{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
