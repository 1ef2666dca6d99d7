"""Reading the document tables and choosing what a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from the checksum of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, label: str,
                    limit: int, reserve: int = 0) -> DataFrame:
    """Texts and labels of at most ``limit`` labelled documents, spread evenly by a hash of the id.

    The first ``reserve`` documents of each label come first, so that rare labels are learned too.
    Only ids are ranked; texts are fetched for the chosen ids alone, which are few enough to send
    to every task. Rows without a label are left out. A document labelled twice counts once, with
    its smaller label, and so does a repeated id, with its smallest text.
    """
    order = [F.xxhash64(F.col(id_column).cast("string")), F.col(id_column)]
    known = (labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
             .groupBy(id_column).agg(F.min(label).alias("label")))
    chosen = known.orderBy(*order).limit(limit)
    if reserve:
        ranked = known.withColumn("_rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
        chosen = (ranked.where(F.col("_rank") <= reserve).unionByName(chosen.withColumn("_rank", F.lit(reserve + 1)))
                  .groupBy(id_column, "label").agg(F.min("_rank").alias("_rank")).orderBy("_rank", *order).limit(limit).drop("_rank"))
    return (docs.select(id_column, F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), id_column).groupBy(id_column).agg(F.min("text").alias("text"), F.min("label").alias("label")))
