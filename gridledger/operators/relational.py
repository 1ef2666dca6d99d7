"""Relational building blocks: checked broadcasts, dedupe, per-key picks,
equal-share allocation, set operations and sequential ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.session import materialize

#: Largest number of rows hinted for broadcast. Larger sides are left to the
#: planner (sort-merge join, or an adaptive broadcast if they turn out small).
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when its row count is within bounds.

    ``rows`` is a known upper bound on the row count (for example the size of
    the lookup table it derives from); without it the rows are counted.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate to every row of ``df``.

    ``scalars`` must be an aggregate without grouping keys (one row by
    construction). It becomes a scalar subquery: Spark runs it once as its
    own job and inlines the value into the projection, so no join, broadcast
    or cross product is planned and ``df`` keeps its partitioning.
    """
    packed = scalars.select(F.struct(*scalars.columns).alias("_scalars")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in scalars.columns])


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Add the columns of ``right`` to the rows of ``left`` with equal ``keys``, where nulls are equal too."""
    named = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(named, same, how).drop(*[f"_right_{k}" for k in keys])


def _order(cols: Sequence[Column | str], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def keep_best_per_key(df: DataFrame, key: Sequence[Column | str], prefer_high: Sequence[Column | str],
                      then_low: Sequence[Column | str] = ()) -> DataFrame:
    """One row per key: greatest ``prefer_high`` values (nulls lose), then
    smallest ``then_low`` values.

    Null key parts compare equal (window partitions group nulls together).
    A ``row_number() == 1`` filter lets Spark insert a partial per-key limit
    before the shuffle, so a hot key sends one row per map task.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in key]
    w = Window.partitionBy(*key_cols).orderBy(*_order(prefer_high, True), *_order(then_low, False))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, nulls last)."""
    w = Window.partitionBy(*key).orderBy(*_order(order, False))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def allocate_equal_shares(rows: DataFrame, key: str, share: str = "share") -> DataFrame:
    """Give each of an entity's n rows the share 1/n.

    The per-key count is a partial (map-side) aggregate joined back, so a key
    holding many rows is never gathered into one window partition.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.join(counts, key, "left")
            .withColumn(share, F.lit(1.0) / F.col("_n").cast("double")).drop("_n"))


def union_prefer_new(new: DataFrame, old: DataFrame, key: str, flag: str = "from_old") -> DataFrame:
    """All new rows plus the old rows whose key is absent from ``new``."""
    gone = old.join(new.select(key), key, "left_anti")
    return (new.withColumn(flag, F.lit(False))
            .unionByName(gone.withColumn(flag, F.lit(True)), allowMissingColumns=True))


def compare_key_sets(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Each distinct key with membership ``both``, ``old_only`` or ``new_only``."""
    o = old.select(key).distinct().withColumn("_o", F.lit(True))
    n = new.select(key).distinct().withColumn("_n", F.lit(True))
    j = o.join(n, key, "full")
    return j.select(key, F.when(F.col("_o") & F.col("_n"), "both")
                    .when(F.col("_o"), "old_only").otherwise("new_only").alias("membership"))


def assign_sequential_ids(df: DataFrame, order: str, offset: int = 0, out: str = "seq_id",
                          buckets: int = 64) -> DataFrame:
    """Dense, gap-free ids in ``order`` (unique values) starting at ``offset``.

    Range-partitions by the order column, numbers rows inside each range, and
    adds the cumulative count of the earlier ranges; no global single-task
    window over the rows. The ranges are sampled, so they are written once:
    drawn twice they could differ, and ids would repeat.
    """
    with_part = materialize(df.repartitionByRange(buckets, order).withColumn("_p", F.spark_partition_id()))
    w = Window.partitionBy("_p").orderBy(order)
    numbered = with_part.withColumn("_i", F.row_number().over(w))
    sizes = with_part.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    starts = sizes.withColumn(
        "_start", F.coalesce(F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)))
    return (numbered.join(F.broadcast(starts.select("_p", "_start")), "_p")
            .withColumn(out, (F.col("_start") + F.col("_i") - 1 + F.lit(offset)).cast("long"))
            .drop("_p", "_i", "_start"))


def share_of_total(df: DataFrame, keys: Sequence[str], measure: str, out: str = "share_pct",
                   decimals: int = 2) -> DataFrame:
    """Group sums and their percentage of the grand total (half-even rounding)."""
    sums = df.groupBy(*keys).agg(F.sum(measure).alias(measure))
    total = sums.agg(F.sum(measure).alias("_total"))
    return (with_scalars(sums, total)
            .withColumn(out, F.bround(F.try_divide(F.col(measure) * 100.0, F.col("_total")), decimals))
            .drop("_total"))


def allocate_by_share(assets: DataFrame, owners: DataFrame, key: str, owner: str, share: str,
                      measures: Sequence[str]) -> DataFrame:
    """One row per asset and owner with measures scaled by the owner's share;
    an asset without owner rows is held wholly (owner null, share 1). An owner
    whose share is unknown gets null measures."""
    j = assets.join(owners.select(key, owner, share, F.lit(True).alias("_owned")), key, "left")
    s = F.when(F.col("_owned"), F.col(share)).otherwise(1.0)
    return j.withColumns({share: s, **{m: F.col(m) * s for m in measures}}).drop("_owned")


class CardinalityError(RuntimeError):
    pass


def _duplicate_key_count(df: DataFrame, keys: Sequence[Column]) -> int:
    """Number of key values held by more than one row (null keys never join,
    so they are left out)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & k.isNotNull()
    return (df.where(not_null).groupBy(*keys).count().where(F.col("count") > 1).count())


def join_checked(left: DataFrame, right: DataFrame, on: Sequence[str] | Column, how: str = "inner",
                 cardinality: str | None = None,
                 left_keys: Sequence[Column] | None = None,
                 right_keys: Sequence[Column] | None = None) -> DataFrame:
    """Equi-join with an optional ``1:1``, ``m:1`` or ``1:m`` guarantee.

    ``on`` is a list of shared column names or a join condition (expression
    keys); with a condition, pass the key expressions of each side as
    ``left_keys`` / ``right_keys`` for the check. A side that must be unique
    is checked with one aggregate before the join is returned, and a
    violation raises ``CardinalityError``.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    if cardinality not in (None, "1:1", "m:1", "1:m"):
        raise ValueError(f"unsupported cardinality {cardinality!r}")
    if cardinality:
        lk = left_keys if left_keys is not None else [F.col(c) for c in on]
        rk = right_keys if right_keys is not None else [F.col(c) for c in on]
        if cardinality in ("1:1", "1:m") and _duplicate_key_count(left, lk):
            raise CardinalityError(f"left keys are not unique for a {cardinality} join")
        if cardinality in ("1:1", "m:1") and _duplicate_key_count(right, rk):
            raise CardinalityError(f"right keys are not unique for a {cardinality} join")
    return left.join(right, on, how)


def replace_slice(base: DataFrame, other: DataFrame, predicate: Column) -> DataFrame:
    """Rows of ``base`` outside the slice ``predicate`` plus the rows of
    ``other`` inside it: one source replaces another for chosen regions or
    resources. A null predicate counts as outside the slice."""
    inside = F.coalesce(predicate, F.lit(False))
    return base.where(~inside).unionByName(other.where(inside), allowMissingColumns=True)


def union_sources(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack frames by column name, tagging each row with its source name;
    columns a frame lacks are null."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def top_k_groups(df: DataFrame, keys: Sequence[str], measure: str, k: int, out: str = "total") -> DataFrame:
    """The ``k`` groups with the largest sum of ``measure`` (ties to the
    smaller keys), ranked from 1. The sums are partial aggregates; only the
    group totals reach the final sort, and the limit is the feature."""
    sums = df.groupBy(*keys).agg(F.sum(measure).alias(out)).where(F.col(out).isNotNull())
    order = [F.col(out).desc(), *[F.col(c).asc_nulls_last() for c in keys]]
    top = sums.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *keys, out)


def impute_unique_in_group(df: DataFrame, donors: DataFrame, group: str, col: str) -> DataFrame:
    """Fill null ``col`` from the donors of the row's ``group`` when all donors
    of that group agree on one non-null value; otherwise leave it null."""
    single = (donors.where(F.col(group).isNotNull() & F.col(col).isNotNull())
              .groupBy(group).agg(F.count_distinct(col).alias("_n"), F.min(col).alias("_v"))
              .where(F.col("_n") == 1).select(group, "_v"))
    return (df.join(single, group, "left")
            .withColumn(col, F.coalesce(F.col(col), F.col("_v"))).drop("_v").select(*df.columns))
