"""State permitting authority for wind projects, from stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.text import trim_all
from gridledger.operators import places, relational
from gridledger.session import report_rows
from gridledger.sources import pages as P
from gridledger.sources.tables import read_table

#: Permitting authority values; anything else (TBD, n/a, empty) is null.
AUTHORITIES = ["State", "Local", "Hybrid"]


def extract_html_records(spark: SparkSession, root: str) -> DataFrame:
    """One permitting record per state block of the stored pages. Unknown labels are reported with
    their page and state."""
    records = P.extract_html_records(read_table(spark, root, "permit_pages")).select(
        "page_id", "state", "authority_raw", "description", "link", "unknown_labels")
    report_rows(records.select("page_id", "state", F.explode("unknown_labels").alias("label")),
                "labels of permit pages are unknown")
    return records


def normalize_authority(col) -> "F.Column":
    t = F.lower(trim_all(col))
    out = None
    for a in AUTHORITIES:
        out = F.when(t == a.lower(), a) if out is None else out.when(t == a.lower(), a)
    return out


def state_permitting_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per state with its wind permitting authority: State, Local,
    Hybrid or null. Paragraphs with unexpected labels are skipped; a state on
    several pages keeps the record of the highest page id."""
    gaz = read_table(spark, root, "place_gazetteer")
    rec = P.extract_html_records(read_table(spark, root, "permit_pages"))
    states = relational.broadcast_if_small(places.state_keys(gaz))
    # a block without a heading is named by its id, which carries the postal
    # abbreviation after a prefix
    key = F.lower(trim_all(F.regexp_replace(F.col("state"), r"^st-", "")))
    j = rec.join(states, key == F.col("state_key"), "left")
    best = relational.keep_best_per_key(j, ["state_id_fips", "state"], ["page_id"])
    best = relational.keep_best_per_key(best, ["state_id_fips"], ["page_id"], ["state"])
    return best.select("state_id_fips", F.col("state").alias("state_name"),
                       normalize_authority(F.col("authority_raw")).alias("permitting_type"),
                       F.col("authority_raw").alias("raw_permitting_type"), "description", "link")
