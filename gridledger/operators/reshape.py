"""Reshaping: YAML capacity breakdowns, delimited lists, unpivots and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TYPE_LINE = r"^- canonical_gen_type: (.+?)\s*$"
_VALUE_LINE = r"^  (mw|mwh): ([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*$"
_ITEM = r"(?m)^- canonical_gen_type: (.+?)[ \t]*\n  (mw|mwh): ([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)[ \t]*$"


def breakdown_items(text: Column) -> Column:
    """Items of a YAML list of ``canonical_gen_type`` with ``mw`` or ``mwh``.

    Returns ``array<struct<pos, resource, unit, value>>``; null for null text
    and an empty array for malformed YAML (any line that is neither an item
    head nor a two-space-indented measure, or a head without its measure).
    """
    lines = F.filter(F.split(F.regexp_replace(text, "\r", ""), "\n"), lambda l: F.trim(l) != "")
    well_formed = F.forall(lines, lambda l: l.rlike(_TYPE_LINE) | l.rlike(_VALUE_LINE))
    types = F.regexp_extract_all(text, F.lit(_ITEM), 1)
    units = F.regexp_extract_all(text, F.lit(_ITEM), 2)
    values = F.regexp_extract_all(text, F.lit(_ITEM), 3)
    complete = well_formed & (F.size(lines) == 2 * F.size(types))
    items = F.transform(types, lambda t, i: F.struct(
        i.alias("pos"), t.alias("resource"), F.get(units, i).alias("unit"),
        F.get(values, i).try_cast("double").alias("value")))
    empty = F.array().cast("array<struct<pos:int,resource:string,unit:string,value:double>>")
    return F.when(text.isNull(), F.lit(None)).when(complete, items).otherwise(empty)


def remove_one_per_exclusion(items: DataFrame, exclusions: DataFrame | None,
                             key: Sequence[str]) -> DataFrame:
    """Drop one matching item per exclusion row (not every match).

    ``exclusions`` has the ``key`` columns; each of its rows removes one item
    with those values, the earliest by ``pos``.
    """
    if exclusions is None:
        return items
    n_excl = exclusions.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_excl"))
    w = Window.partitionBy(*key).orderBy("pos")
    return (items.join(F.broadcast(n_excl), list(key), "left")
            .withColumn("_k", F.row_number().over(w))
            .where(F.col("_n_excl").isNull() | (F.col("_k") > F.col("_n_excl")))
            .drop("_n_excl", "_k"))


def unpivot_to_text(df: DataFrame, ids: Sequence[str], name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Every non-id column as (name, value-as-text) rows, nulls kept."""
    cols = [c for c in df.columns if c not in ids]
    typed = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return typed.unpivot(list(ids), cols, name, value)


def pivot_declared(df: DataFrame, index: Sequence[str], column: str, values: Sequence,
                   agg: Column, names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide with the pivot values declared (no extra job to find them)."""
    wide = df.groupBy(*index).pivot(column, list(values)).agg(agg)
    if names:
        for v, n in zip(values, names):
            wide = wide.withColumnRenamed(str(v), n)
    return wide


def explode_links(df: DataFrame, key: str, col: str, out: str, delimiter_pattern: str = ";") -> DataFrame:
    """One row per key and distinct trimmed non-empty item; null lists vanish."""
    from gridledger.functions.text import split_items
    return (df.select(key, F.explode(split_items(F.col(col), delimiter_pattern)).alias(out))
            .distinct())


def unpivot_measures(df: DataFrame, ids: Sequence[str], name: str = "variable", value: str = "value",
                     measures: Sequence[str] | None = None) -> DataFrame:
    """Wide to long: one row per id and measure column, nulls kept. The
    measures (all non-id columns by default) must share a type or widen to
    one."""
    cols = list(measures) if measures is not None else [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), cols, name, value)


def normalize_entities(flat: DataFrame, specs: dict[str, tuple[Sequence[str], Sequence[str]]],
                       latest: str | None = None) -> dict[str, DataFrame]:
    """Split a flat table into keyed entity tables.

    ``specs`` maps a table name to ``(key columns, attribute columns)``. Each
    table gets one row per key; when rows of one key disagree, the row with
    the greatest ``latest`` value wins (then the greatest attributes, so the
    choice is deterministic). A spec without attributes is a link table of
    distinct key tuples. Rows with a null key part are dropped.
    """
    from gridledger.operators.relational import keep_best_per_key
    out = {}
    for table, (keys, attrs) in specs.items():
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        rows = flat.where(not_null)
        if not attrs:
            out[table] = rows.select(*keys).distinct()
            continue
        order = ([latest] if latest else []) + list(attrs)
        cols = list(keys) + list(attrs) + ([latest] if latest and latest not in attrs else [])
        best = keep_best_per_key(rows.select(*cols), list(keys), order)
        out[table] = best.select(*keys, *attrs)
    return out
