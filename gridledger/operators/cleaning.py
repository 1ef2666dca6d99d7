"""Row corrections: checked patches and override tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PatchCountMismatch(RuntimeError):
    pass


def patch_values(df: DataFrame, where: Column, values: Mapping[str, Column],
                 expected: int | None = None) -> DataFrame:
    """Set ``values`` on rows matching ``where`` only if the number of matching
    rows equals ``expected`` (``None`` accepts the current count); otherwise
    fail. The count is one aggregate over the input."""
    n = df.agg(F.count_if(where).alias("n")).first()["n"]
    if expected is not None and n != expected:
        raise PatchCountMismatch(f"patch matched {n} rows, expected {expected}")
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def apply_overrides(df: DataFrame, fixes: DataFrame, on: Sequence[str], insert: bool = True,
                    flag: str = "from_fix") -> DataFrame:
    """Non-null values of ``fixes`` win over the originals (a null in a fix
    keeps the original). With ``insert`` unmatched fixes become new rows.
    ``flag`` marks rows touched by a fix."""
    on = list(on)
    cols = [c for c in fixes.columns if c not in on]
    f = fixes.select(*on, *[F.col(c).alias(f"_fix_{c}") for c in cols]).withColumn("_fixed", F.lit(True))
    j = df.join(f, on, "full" if insert else "left")
    out = []
    for c in df.columns:
        if c in on:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out, F.coalesce(F.col("_fixed"), F.lit(False)).alias(flag))


def select_rename(df: DataFrame, spec: Mapping[str, str | tuple[str, str] | None]) -> DataFrame:
    """Select, rename, cast and drop columns from one mapping.

    ``spec`` maps each kept source column to its new name, or to
    ``(new_name, type)`` to cast it as well (``try_cast``: a value that does
    not fit becomes null); ``None`` keeps the name. Columns not in ``spec``
    are dropped; a ``spec`` column missing from ``df`` is an error.
    """
    missing = [c for c in spec if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    out = []
    for src, target in spec.items():
        if target is None:
            out.append(F.col(src))
        elif isinstance(target, tuple):
            name, dtype = target
            out.append(F.col(src).try_cast(dtype).alias(name))
        else:
            out.append(F.col(src).alias(target))
    return df.select(*out)


def rescale_percents(df: DataFrame, percent_cols: Sequence[str], percentile_cols: Sequence[str] = ()) -> DataFrame:
    """Put percent columns on a 0-1 scale and percentile columns on 0-100.

    Each column's scale is read from its maximum over the whole table (one
    aggregate, attached as a scalar): up to 1 stays, up to 105 is divided by
    100, up to 10500 by 10000; a larger maximum or a negative value fails
    the job. Percentile columns whose maximum is at most 1 are multiplied
    by 100.
    """
    from gridledger.operators.relational import with_scalars
    if not percent_cols and not percentile_cols:
        return df
    stats = df.agg(*[F.max(c).alias(f"_max_{c}") for c in [*percent_cols, *percentile_cols]],
                   *[F.min(c).alias(f"_min_{c}") for c in percent_cols])
    j = with_scalars(df, stats)
    changes = {}
    for c in percent_cols:
        mx, mn = F.col(f"_max_{c}"), F.col(f"_min_{c}")
        divisor = (F.when(mx.isNull() | (mx <= 1), F.lit(1.0)).when(mx <= 105, F.lit(100.0))
                   .when(mx <= 10500, F.lit(10000.0)))
        bad = F.concat(F.lit(f"cannot infer the scale of {c}"))
        checked = F.when(mn < 0, F.raise_error(bad)).when(divisor.isNull(), F.raise_error(bad))
        changes[c] = F.coalesce(checked.cast("double"), F.col(c) / divisor)
    for c in percentile_cols:
        mx = F.col(f"_max_{c}")
        changes[c] = F.when(mx <= 1, F.col(c) * 100.0).otherwise(F.col(c).cast("double"))
    return j.withColumns(changes).select(*df.columns)
