"""Exact quantiles of groups of any size.

Values are counted, and the distinct ones sorted over the whole cluster. A value's place in its
group follows from the counts of the ranges before its own, so no task and no buffer ever holds
a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.relational import join_null_safe
from gridledger.session import materialize


def exact_quantiles(df: DataFrame, keys: Sequence[str], col: str, quantiles: Mapping[str, float]) -> DataFrame:
    """One row per group with a column for each of ``quantiles`` (name and fraction), interpolated
    between the two nearest values.

    Null values are skipped, null keys form a group, and a group of nulls only has no row. Without
    keys there is one row, of nulls if there is no value.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    # ranges are sampled: drawn twice they could differ, so they are written once
    spread = materialize(counts.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()))
    held = spread.groupBy(*keys, "_range").agg(F.sum("_n").alias("_held"))
    before = F.sum("_held").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_held")
    starts = held.select(*keys, "_range", before.alias("_before"),
                         F.sum("_held").over(Window.partitionBy(*keys)).alias("_total"))
    upto = F.sum("_n").over(Window.partitionBy("_range", *keys).orderBy("_value"))
    placed = (join_null_safe(spread.withColumn("_upto", upto), starts, [*keys, "_range"], "inner")
              .withColumn("_end", F.col("_before") + F.col("_upto")))

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_n") <= place) & (place < F.col("_end")), F.col("_value"))).cast("double")

    def place(q: float) -> Column:
        return (F.col("_total") - 1) * F.lit(float(q))

    ends = placed.groupBy(*keys).agg(F.max("_total").alias("_total"), *[
        value_at(side(place(q))).alias(f"_{name}_{side.__name__}")
        for name, q in quantiles.items() for side in (F.floor, F.ceil)])
    return ends.select(*keys, *[
        F.when(F.floor(place(q)) == F.ceil(place(q)), F.col(f"_{name}_floor")).otherwise(
            (F.ceil(place(q)) - place(q)) * F.col(f"_{name}_floor")
            + (place(q) - F.floor(place(q))) * F.col(f"_{name}_ceil")).alias(name)
        for name, q in quantiles.items()])
