"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["queue_raw", "place_gazetteer", "county_shapes", "permit_pages", "generator_changelog",
          "fuel_monthly", "project_snapshots", "ordinance_paragraphs", "siting_rules"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    cols = spark_df.columns
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    got = rows(spark_df.toPandas(), cols)
    want = rows(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
