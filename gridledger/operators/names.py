"""Column-name normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridledger.functions.text import snake_case


class NameCollision(ValueError):
    pass


def normalized_names(columns: list[str], prefix: str = "", max_len: int | None = None) -> list[str]:
    """Snake-case names with an optional prefix and length limit; two columns
    mapping to one name is an error."""
    out = []
    for c in columns:
        n = prefix + snake_case(c)
        out.append(n[:max_len] if max_len else n)
    seen: dict[str, str] = {}
    for c, n in zip(columns, out):
        if n in seen:
            raise NameCollision(f"columns {seen[n]!r} and {c!r} both map to {n!r}")
        seen[n] = c
    return out


def normalize_columns(df: DataFrame, prefix: str = "", max_len: int | None = None) -> DataFrame:
    """``df`` with snake-case column names."""
    return df.toDF(*normalized_names(df.columns, prefix, max_len))


def normalized_names_frame(df: DataFrame, prefix: str = "", max_len: int | None = None) -> DataFrame:
    """(position, original, normalized) for each column of ``df``, in order."""
    names = normalized_names(df.columns, prefix, max_len)
    rows = [(i, c, n) for i, (c, n) in enumerate(zip(df.columns, names))]
    return df.sparkSession.createDataFrame(rows, "position int, original string, normalized string")
