"""Session defaults and the shared checkpoint folder."""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: adaptive execution (runtime broadcast of
#: small sides, skew-join splitting, partition coalescing), UTC wall clock so
#: that timestamp arithmetic never crosses a daylight-saving gap, and ANSI
#: semantics so that bad casts fail loudly unless a ``try_`` form is used.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gridledger",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the library's defaults.

    ``master`` is only for local use; on a cluster leave it ``None`` so that
    the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster it must be storage that all executors share and that survives
    their loss, so an unset folder is an error there. A session that runs in one
    process may leave it unset and uses a folder under its warehouse.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def materialize(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    continue from the written copy: one job computes it, a lost executor
    does not recompute the upstream plan, and downstream plans stay small.

    Parquet buffers whole files of fewer than some hundred rows when it writes
    and reads them, so rows of megabytes need few ``rows_per_file`` (0: any number)."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    (df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python at most ``rows`` rows at once in the jobs run inside, for rows of megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def report_rows(df: DataFrame, what: str) -> None:
    """Write rows that a job leaves out or doubts to a table of their own, and warn of them."""
    kept = materialize(df)
    n = kept.count()
    if n:
        logging.getLogger("gridledger").warning("%d %s: see %s", n, what, os.path.dirname(kept.inputFiles()[0]))
