"""Table contracts: declared columns, keys and casts for warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import null_placeholder_years, parse_date_text


@dataclass(frozen=True)
class TableContract:
    """Columns (name -> Spark SQL type), key, and the text date columns to parse."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    keep_raw: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default_factory=tuple)


def floor_to_millis(ts: Column) -> Column:
    """Floor a zone-less timestamp to milliseconds without a zone change."""
    surplus = F.extract(F.lit("SECOND"), ts) % F.lit("0.001").cast("decimal(8,6)")
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), surplus)


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Cast ``df`` to ``contract``: absent columns become null, text dates are
    parsed (years 1899 and 1900 nulled), timestamps are floored to ms, other
    columns are cast. ``keep_raw`` columns are also kept as ``<name>_raw``."""
    out = []
    for name, dtype in contract.columns.items():
        if name.endswith("_raw") and name[:-4] in contract.keep_raw:
            src = name[:-4]
            out.append((F.col(src) if src in df.columns else F.lit(None)).cast("string").alias(name))
            continue
        if name not in df.columns:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif name in contract.date_columns:
            out.append(null_placeholder_years(parse_date_text(name)).alias(name))
        elif dtype == "timestamp_ntz":
            out.append(floor_to_millis(F.col(name).cast("timestamp_ntz")).alias(name))
        else:
            out.append(F.col(name).try_cast(dtype).alias(name) if dtype != "string"
                       else F.col(name).cast("string").alias(name))
    return df.select(*out)


QUEUE_CONFORMED = TableContract(
    name="queue_conformed",
    columns={
        "project_id": "string", "queue_date": "timestamp_ntz", "proposed_completion_date": "timestamp_ntz",
        "actual_completion_date": "timestamp_ntz", "withdrawn_date": "timestamp_ntz",
        "capacity_mw": "double", "ingested_at": "timestamp_ntz", "queue_date_raw": "string",
    },
    date_columns=("queue_date", "proposed_completion_date", "actual_completion_date", "withdrawn_date"),
    keep_raw=("queue_date",),
)
