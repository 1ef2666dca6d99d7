"""Keep the queue project table current as feed files arrive.

A Structured Streaming query reads new feed files; each micro-batch is
stored under its batch id (re-running a batch after a failure rewrites the
same folder, so nothing is lost or counted twice). The projects the batch
can change (its own ids and those sharing a dedupe key with them) are
recomputed from their stored rows and replace their old rows in a new
version of the project table. The table is a function of the set of rows
received, so late rows, repeats and arrival order cannot change it. The
stream's checkpoint lets a restarted query resume after the last committed
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.sources.tables import RAW_SCHEMAS

PROJECT_COLUMNS = ["project_id", "queue_status", "capacity_mw", "is_actionable", "is_nearly_certain"]


def _paths(state_root: str) -> dict[str, str]:
    s = state_root.rstrip("/")
    return {"rows": f"{s}/rows", "projects": f"{s}/projects", "keys": f"{s}/keys",
            "checkpoint": f"{s}/_checkpoint"}


def _version_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest published version below ``batch_id`` (re-running a batch
    after a failure reads the same earlier state)."""
    from pyspark.errors import AnalysisException
    try:
        versions = spark.read.parquet(root).select("version")
    except AnalysisException:
        return None
    latest = versions.where(F.col("version") < batch_id).agg(F.max("version").alias("v")).first()["v"]
    return None if latest is None else int(latest)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str,
                gazetteer: DataFrame) -> None:
    """Store one micro-batch idempotently and publish the updated project table.

    Only projects the batch can change are recomputed: the batch's project
    ids and every project sharing a dedupe key (before or after the batch)
    with one of them. A project's row depends only on its own raw rows and
    on the projects with its dedupe key, so the result equals a rebuild from
    every stored row, while the work follows the batch. The state table
    ``keys`` holds each project's dedupe key for the next batch.
    """
    from gridledger.plans.queue import QueueWarehouse, dedupe_keys
    p = _paths(state_root)
    batch.write.mode("overwrite").parquet(f"{p['rows']}/batch={batch_id}")
    rows = spark.read.schema(RAW_SCHEMAS["queue_raw"]).parquet(f"{p['rows']}/batch=*")
    touched = (spark.read.schema(RAW_SCHEMAS["queue_raw"]).parquet(f"{p['rows']}/batch={batch_id}")
               .select("project_id").distinct())
    prior = _version_before(spark, p["keys"], batch_id)
    if prior is None:
        old_keys = spark.createDataFrame([], "project_id string, dedupe_key long")
        old_projects = None
    else:
        old_keys = spark.read.parquet(f"{p['keys']}/version={prior:012d}")
        old_projects = spark.read.parquet(f"{p['projects']}/version={prior:012d}")
    new_touched_keys = dedupe_keys(rows.join(touched, "project_id", "left_semi"), gazetteer)
    affected_keys = (new_touched_keys.select("dedupe_key")
                     .unionByName(old_keys.join(touched, "project_id", "left_semi").select("dedupe_key"))
                     .distinct())
    affected = (old_keys.join(affected_keys, "dedupe_key", "left_semi").select("project_id")
                .unionByName(touched).distinct())
    affected_rows = rows.join(affected, "project_id", "left_semi")
    fresh = QueueWarehouse(affected_rows, gazetteer).projects_full.select(*PROJECT_COLUMNS)
    fresh_keys = dedupe_keys(affected_rows, gazetteer)
    if old_projects is None:
        projects, keys = fresh, fresh_keys
    else:
        projects = old_projects.join(affected, "project_id", "left_anti").unionByName(fresh)
        keys = old_keys.join(affected, "project_id", "left_anti").unionByName(fresh_keys)
    keys.write.mode("overwrite").parquet(f"{p['keys']}/version={batch_id:012d}")
    projects.write.mode("overwrite").parquet(f"{p['projects']}/version={batch_id:012d}")


def latest_projects(spark: SparkSession, state_root: str) -> DataFrame:
    """The most recently published project table."""
    p = _paths(state_root)
    versions = spark.read.parquet(p["projects"]).select("version").distinct()
    latest = versions.agg(F.max("version").alias("v")).first()["v"]
    return spark.read.parquet(f"{p['projects']}/version={latest:012d}")


def start_upsert_stream(spark: SparkSession, feed_path: str, state_root: str, gazetteer: DataFrame,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        base_path: str | None = None):
    """Start the streaming merge of feed files under ``feed_path`` (a folder
    or glob of Parquet files) into the project table under ``state_root``."""
    p = _paths(state_root)
    reader = spark.readStream.schema(RAW_SCHEMAS["queue_raw"])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_path)
    writer = (stream.writeStream.option("checkpointLocation", p["checkpoint"])
              .foreachBatch(lambda df, bid: merge_batch(spark, df, bid, state_root, gazetteer)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def queue_feed_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw queue feed under ``root`` into a project table and
    return the final table. State lives in a fresh folder under the shared
    checkpoint folder."""
    import uuid

    from gridledger.plans.release import release_root
    from gridledger.sources.tables import read_table, table_path
    state_root = release_root(spark).rsplit("/", 1)[0] + f"/queue_feed/{uuid.uuid4().hex}"
    feed = table_path(root, "queue_raw").replace("queue_raw.parquet", "queue_raw*.parquet")
    query = start_upsert_stream(spark, feed, state_root, read_table(spark, root, "place_gazetteer"),
                                base_path=root.rstrip("/"))
    query.awaitTermination()
    return latest_projects(spark, state_root)
