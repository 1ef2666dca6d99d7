"""Temporal operators: snapshots, change logs, as-of lookups, period
expansion and rolling windows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators import relational


def latest_snapshot(df: DataFrame, time: str) -> DataFrame:
    """Rows at the table-wide greatest ``time`` (not each entity's latest)."""
    latest = df.agg(F.max(time).alias("_latest"))
    return (df.join(F.broadcast(latest), F.col(time) == F.col("_latest"), "left_semi"))


def state_as_of(history: DataFrame, key: Sequence[str], time: str, cutoff: str) -> DataFrame:
    """Each entity's last record strictly before ``cutoff``."""
    before = history.where(F.col(time) < F.lit(cutoff).cast("timestamp_ntz"))
    return relational.keep_best_per_key(before, key, [time])


def snapshot_changelog(df: DataFrame, key: str, time: str, ignore: Sequence[str] = (),
                       valid_until: str = "valid_until_date") -> DataFrame:
    """Keep each entity's first snapshot and every one that differs from the
    previous snapshot (null-safe, ignoring ``time`` and ``ignore`` columns);
    ``valid_until`` is the next kept row's time. A, B, A gives three versions.

    One row per (key, time) is expected. The window runs per entity over its
    snapshots, a number bounded by the snapshot count.
    """
    compare = [c for c in df.columns if c not in {key, time, *ignore}]
    w = Window.partitionBy(key).orderBy(time)
    prev = F.lag(F.struct(*compare)).over(w)
    same = F.lit(True)
    for c in compare:
        same = same & prev[c].eqNullSafe(F.col(c))
    flagged = df.withColumn("_keep", F.lag(F.lit(1)).over(w).isNull() | ~same)
    kept = flagged.where("_keep").drop("_keep")
    return kept.withColumn(valid_until, F.lead(time).over(Window.partitionBy(key).orderBy(time)))


def period_end_expr(start: Column, freq: str) -> Column:
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[freq]
    step = {"month": 1, "quarter": 3, "year": 12}[freq]
    return F.last_day(F.add_months(F.trunc(start, unit), step - 1))


def interval_period_ends(intervals: DataFrame, start: str, end: str, freq: str = "quarter",
                         out: str = "period_end") -> DataFrame:
    """Pair each interval with every period end it contains (closed at both
    ends; a null end is open). Period ends run from the table's first start
    to its last start.

    Each interval is expanded into its own period ends with ``sequence``; the
    work is proportional to the output, and no interval is compared with the
    whole spine.
    """
    step = {"month": 1, "quarter": 3, "year": 12}[freq]
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[freq]
    bounds = intervals.agg(F.min(start).alias("_t0"), F.max(start).alias("_t1"))
    j = relational.with_scalars(intervals, bounds)
    first = F.greatest(F.trunc(F.col(start), unit), F.trunc(F.col("_t0"), unit))
    last_end = F.least(F.coalesce(F.col(end).cast("date"), F.col("_t1").cast("date")), F.col("_t1").cast("date"))
    seq = F.when(first <= last_end, F.sequence(first, F.trunc(last_end, unit), F.expr(f"INTERVAL {step} MONTHS")))
    expanded = j.select("*", F.explode(seq).alias("_ps")).withColumn(
        out, F.last_day(F.add_months(F.col("_ps"), step - 1)))
    pe_ts = F.col(out).cast("timestamp_ntz")
    held = expanded.where((F.col(start) <= pe_ts)
                          & (F.col(end).isNull() | (F.col(out) <= F.col(end).cast("date")))
                          & (F.col("_t0") <= pe_ts) & (pe_ts <= F.col("_t1")))
    return held.drop("_t0", "_t1", "_ps")


def rolling_mean(df: DataFrame, keys: Sequence[str], order: str, col: str, n: int, out: str) -> DataFrame:
    """Mean over the current row and the n-1 before it; null until n rows exist."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.when(F.count(F.lit(1)).over(w) == n, F.avg(col).over(w)))


#: Left rows of an as-of join per task, once there are more than the session's shuffle partitions hold.
ASOF_TASK_ROWS = 500_000


def asof_join_nearest(left: DataFrame, right: DataFrame, by: str, on: str, matched: str) -> DataFrame:
    """Attach to each left row the right row of the same ``by`` whose ``on``
    is nearest; equal distance goes to the earlier right row. Left rows with
    no candidate (or no time) keep nulls.

    The search runs on distinct (by, on) keys of both sides, so the window
    per ``by`` value holds at most its distinct times, and the result is
    joined back to every left row. Both searches are running windows, in
    opposite orders. Large tables are dealt over more tasks, so that a task
    needs no more memory as they grow.
    """
    tasks = ceil(left.count() / ASOF_TASK_ROWS)
    many = tasks > int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payload = [c for c in right.columns if c not in (by, on)]
    r = right.select(by, F.col(on).alias("_t"), F.struct(F.col(on).alias(matched), *payload).alias("_rec"))
    lkeys = left.select(by, F.col(on).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    both = (lkeys.select(by, "_t", F.lit(None).cast(r.schema["_rec"].dataType).alias("_rec"), F.lit(1).alias("_side"))
            .unionByName(r.withColumn("_side", F.lit(0))))
    w_prev = Window.partitionBy(by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(by).orderBy(F.desc("_t"), "_side").rowsBetween(Window.unboundedPreceding, 0)
    if many:
        both = both.repartition(tasks, by)
    near = (both.select(by, "_t", "_side",
                        F.last("_rec", ignorenulls=True).over(w_prev).alias("_prev"),
                        F.last("_rec", ignorenulls=True).over(w_next).alias("_next"))
            .where(F.col("_side") == 1))
    dprev = F.unix_micros(F.col("_t").cast("timestamp_ltz")) - F.unix_micros(F.col(f"_prev.{matched}").cast("timestamp_ltz"))
    dnext = F.unix_micros(F.col(f"_next.{matched}").cast("timestamp_ltz")) - F.unix_micros(F.col("_t").cast("timestamp_ltz"))
    pick = (F.when(F.col("_prev").isNull(), F.col("_next"))
            .when(F.col("_next").isNull(), F.col("_prev"))
            .when(dprev <= dnext, F.col("_prev")).otherwise(F.col("_next")))
    choice = near.select(by, "_t", pick.alias("_m"))
    if many:
        left, choice = left.repartition(tasks, by, on), choice.repartition(tasks, by, "_t")
    j = left.join(choice, (left[by] == choice[by]) & (left[on] == choice["_t"]), "left")
    return j.select(left["*"], *[F.col(f"_m.{c}").alias(c) for c in [matched, *payload]])


#: Rows per block of a blocked running scan; a key with more rows is split
#: over several tasks.
CARRY_BLOCK_ROWS = 100_000


def carry_forward(df: DataFrame, key: Sequence[str], order: str, values: dict[str, Column],
                  block: int = CARRY_BLOCK_ROWS) -> DataFrame:
    """Add, for each named expression, its last non-null value at or before
    each row within ``key`` in ``order`` (an integral, unique position).

    A running window over a whole key would put a key holding a large part
    of the table in one task. Instead rows are cut into position blocks of
    ``block``: the scan runs inside each block, each block's last value is
    a partial aggregate, and a window over those per-block rows (one per
    block, not per row) carries values into later blocks.
    """
    blk = F.floor(F.col(order) / block).cast("long")
    b = df.withColumn("_blk", blk)
    inside = Window.partitionBy(*key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select("*", *[F.last(expr, ignorenulls=True).over(inside).alias(f"_in_{name}")
                           for name, expr in values.items()])
    tails = b.groupBy(*key, "_blk").agg(*[
        F.max(F.when(expr.isNotNull(), F.struct(F.col(order).alias("o"), expr.alias("v")))).alias(f"_t_{name}")
        for name, expr in values.items()])
    before = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*key, "_blk", *[F.last(F.col(f"_t_{name}.v"), ignorenulls=True).over(before)
                                         .alias(f"_c_{name}") for name in values])
    cond = [local[k].eqNullSafe(carry[k]) for k in key] + [local["_blk"] == carry["_blk"]]
    j = local.join(carry, cond, "left")
    return j.select(local["*"], *[F.coalesce(local[f"_in_{name}"], carry[f"_c_{name}"]).alias(name)
                                  for name in values]).drop("_blk", *[f"_in_{name}" for name in values])


def period_bounds(col: Column, freq: str = "month") -> Column:
    """Struct of ``year``, ``start`` and ``end`` (dates) of the month, quarter
    or year holding ``col``."""
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[freq]
    months = {"month": 1, "quarter": 3, "year": 12}[freq]
    start = F.trunc(col.cast("date"), unit)
    return F.struct(F.year(col).alias("year"), start.alias("start"),
                    F.last_day(F.add_months(start, months - 1)).alias("end"))


def densify(df: DataFrame, key: Sequence[str], time: str, freq: str = "month") -> DataFrame:
    """Every period between each key's first and last ``time`` (period
    starts), with the key's row where one exists and nulls elsewhere.

    The spine is built per key with ``sequence`` + ``explode`` (work follows
    the output), never by crossing all keys with all periods.
    """
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[freq]
    step = {"month": 1, "quarter": 3, "year": 12}[freq]
    rows = df.withColumn(time, F.trunc(F.col(time).cast("date"), unit))
    span = rows.groupBy(*key).agg(F.min(time).alias("_t0"), F.max(time).alias("_t1"))
    spine = span.select(*key, F.explode(F.sequence("_t0", "_t1", F.expr(f"INTERVAL {step} MONTHS"))).alias(time))
    s, r = spine.alias("_s"), rows.alias("_r")
    cond = [F.col(f"_s.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in key] + [F.col(f"_s.{time}") == F.col(f"_r.{time}")]
    return s.join(r, cond, "left").select(*[F.col(f"_s.{k}").alias(k) for k in key], F.col(f"_s.{time}").alias(time),
                                          *[F.col(f"_r.{c}").alias(c) for c in df.columns if c not in (*key, time)])
