"""Data checks that return DataFrames of counts or violations.

Checks never stop a job by themselves; ``raise_on_failures`` turns a check
result into a failure before a write becomes visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    pass


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with their count."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of null values per required column (one row per column)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row.unpivot([], list(cols), "column_name", "n_null")


def orphans(child: DataFrame, parent: DataFrame, on: Sequence[str]) -> DataFrame:
    """Child rows whose non-null foreign key has no parent."""
    keyed = child.where(F.col(on[0]).isNotNull())
    for c in on[1:]:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.join(parent.select(*on).distinct(), list(on), "left_anti")


def dependency_conflicts(df: DataFrame, key: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """(key, attribute, n_values) where an attribute has several non-null values."""
    counts = df.groupBy(*key).agg(*[F.count_distinct(a).alias(a) for a in attributes])
    long = counts.unpivot(list(key), list(attributes), "attribute", "n_values")
    return long.where(F.col("n_values") > 1).withColumn("n_values", F.col("n_values").cast("long"))


def rate_checks(df: DataFrame, rules: Sequence[tuple[str, Column, float, str]]) -> DataFrame:
    """Fractions of rows meeting conditions, compared with limits.

    Each rule is ``(metric, condition, limit, kind)``; kind ``max`` passes
    when the rate is at most the limit, ``min`` when at least.
    """
    total = F.count(F.lit(1))
    row = df.agg(*[F.try_divide(F.count_if(cond).cast("double"), total).alias(name)
                   for name, cond, _, _ in rules])
    spark = df.sparkSession
    limits = spark.createDataFrame([(n, float(lim), kind) for n, _, lim, kind in rules],
                                   "metric string, limit double, kind string")
    long = row.unpivot([], [n for n, *_ in rules], "metric", "value")
    return (long.join(F.broadcast(limits), "metric")
            .select("metric", "value", "limit",
                    F.when(F.col("kind") == "max", F.col("value") <= F.col("limit"))
                    .otherwise(F.col("value") >= F.col("limit")).alias("passed")))


NINES = r"^9{2,}$"


def profile(df: DataFrame) -> DataFrame:
    """Null rate, distinct count and all-nines rate of every column."""
    cols = df.columns
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = texts.unpivot([], cols, "column_name", "value")
    total = F.count(F.lit(1)).cast("double")
    return long.groupBy("column_name").agg(
        (F.count_if(F.col("value").isNull()) / total).alias("null_rate"),
        F.count_distinct("value").cast("long").alias("n_distinct"),
        (F.count_if(F.col("value").rlike(NINES)) / total).alias("nines_rate"))


def domain_violations(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Number of rows breaking each rule (nulls pass unless the rule says otherwise)."""
    row = df.agg(*[F.count_if(F.coalesce(~cond, F.lit(False))).alias(name) for name, cond in rules])
    return row.unpivot([], [n for n, _ in rules], "check", "violations")


def raise_on_failures(checks: DataFrame, passed: str = "passed", label: str = "check") -> None:
    """Fail when any check row did not pass (a small result, one row per check)."""
    failed = checks.where(~F.col(passed)).select(label).collect()
    if failed:
        raise CheckFailed("checks failed: " + ", ".join(str(r[0]) for r in failed))


def transition_matrix(old: DataFrame, new: DataFrame, key: Sequence[str], status: str,
                      measure: str) -> DataFrame:
    """Entity counts and measure totals per (old status, new status) pair; a
    side without the entity has a null status and counts 0."""
    o = old.select(*key, F.col(status).alias("old_status"), F.col(measure).alias("_old_m"),
                   F.lit(True).alias("_in_old"))
    n = new.select(*key, F.col(status).alias("new_status"), F.col(measure).alias("_new_m"),
                   F.lit(True).alias("_in_new"))
    j = o.join(n, list(key), "full")
    return j.groupBy("old_status", "new_status").agg(
        F.count(F.lit(1)).alias("n_generators"),
        F.sum(F.coalesce(F.col("_old_m"), F.lit(0.0))).alias("old_capacity_mw"),
        F.sum(F.coalesce(F.col("_new_m"), F.lit(0.0))).alias("new_capacity_mw"))


def relative_change(old: DataFrame, new: DataFrame, keys: Sequence[str], measure: str,
                    tolerance: float) -> DataFrame:
    """Grouped totals of two releases, full-joined, with |new-old|/old."""
    a = old.groupBy(*keys).agg(F.sum(measure).alias("old_mw"))
    b = new.groupBy(*keys).agg(F.sum(measure).alias("new_mw"))
    j = a.join(b, list(keys), "full").select(
        *keys, F.coalesce("old_mw", F.lit(0.0)).alias("old_mw"), F.coalesce("new_mw", F.lit(0.0)).alias("new_mw"))
    rel = F.when(F.col("old_mw") != 0, F.abs(F.col("new_mw") - F.col("old_mw")) / F.col("old_mw"))
    return j.select(*keys, "old_mw", "new_mw", rel.alias("rel_change")).withColumn(
        "passed", F.col("rel_change").isNull() | (F.col("rel_change") <= tolerance))


def category_drift(old: DataFrame, new: DataFrame, col: str, out: str) -> DataFrame:
    """Per category (null included): old and new counts and (new-old)/new."""
    tagged = (old.select(F.col(col).alias(out), F.lit(1).alias("_o"), F.lit(0).alias("_n"))
              .unionByName(new.select(F.col(col).alias(out), F.lit(0).alias("_o"), F.lit(1).alias("_n"))))
    g = tagged.groupBy(out).agg(F.sum("_o").cast("long").alias("old_n"), F.sum("_n").cast("long").alias("new_n"))
    return g.withColumn("rel_change", F.when(F.col("new_n") != 0,
                                             (F.col("new_n") - F.col("old_n")) / F.col("new_n")))


def diff_tables(old: DataFrame, new: DataFrame, key: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Keys only in one side (side ``old`` or ``new``) and, for keys in both,
    one row per column whose values differ null-safely (side ``both``)."""
    o = old.select(*key, F.struct(*[F.col(c) for c in compare]).alias("_old"))
    n = new.select(*key, F.struct(*[F.col(c) for c in compare]).alias("_new"))
    cond = [o[k].eqNullSafe(n[k]) for k in key]
    j = o.join(n, cond, "full").select(
        *[F.coalesce(o[k], n[k]).alias(k) for k in key], o["_old"], n["_new"])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_old.{c}").cast("string").alias("old_value"),
                               F.col(f"_new.{c}").cast("string").alias("new_value"),
                               (~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))).alias("differs"))
                      for c in compare])
    both = (j.where(F.col("_old").isNotNull() & F.col("_new").isNotNull())
            .select(*key, F.lit("both").alias("side"), F.inline(F.filter(cells, lambda x: x["differs"])))
            .drop("differs"))
    none = F.lit(None).cast("string")
    only_old = j.where(F.col("_new").isNull()).select(*key, F.lit("old").alias("side"), none.alias("column_name"),
                                                      none.alias("old_value"), none.alias("new_value"))
    only_new = j.where(F.col("_old").isNull()).select(*key, F.lit("new").alias("side"), none.alias("column_name"),
                                                      none.alias("old_value"), none.alias("new_value"))
    return only_old.unionByName(only_new).unionByName(both)
