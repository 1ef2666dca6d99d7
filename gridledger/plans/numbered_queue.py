"""A second interconnection-queue layout, and the mart that merges two feeds.

The second layout has one row per project with numbered slot columns:
``resource_type_1, capacity_mw_resource_1, resource_type_2, ...`` for
resource capacity and ``county_1, county_2, ...`` for locations, one state
per project, and its own status vocabulary column
``interconnection_status_lbnl``. ``build_numbered_queue`` turns it into the
same three warehouse tables as the primary feed (projects, locations with
equal shares, resource capacity). Every numbered slot present in the schema
is read, so a project with many counties keeps all of them.

``build_combined_long`` merges the primary feed's long table with this one:
markets listed in ``secondary_markets`` come from the second feed, all other
markets from the primary one. Each row gets its share-weighted megawatts,
the proposed-plant CO2 model, the resource class, a hybrid flag (storage
together with a generating resource in one project) and a flag for counties
with a restrictive local ordinance or ban.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions import vocab
from gridledger.functions.dates import null_placeholder_years, parse_date_text
from gridledger.functions.emissions import proposed_co2e_tonnes
from gridledger.functions.text import poi_token_key, trim_all
from gridledger.operators import places, relational
from gridledger.plans import ordinances, queue
from gridledger.session import materialize

#: Date columns of the second layout and the warehouse names they take.
DATE_COLUMNS = {"queue_date": "queue_date", "date_proposed": "proposed_completion_date",
                "date_withdrawn": "withdrawn_date", "date_operational": "actual_completion_date"}

#: Markets taken from the second feed when merging (regions outside the ISOs).
DEFAULT_SECONDARY_MARKETS = ("West", "Southeast")

STORAGE_RESOURCES = ["Battery Storage"]


def numbered_slots(columns: Sequence[str], prefix: str) -> list[int]:
    """Slot numbers of the columns named ``prefix<n>``, in numeric order."""
    pat = re.compile(re.escape(prefix) + r"(\d+)$")
    return sorted(int(m.group(1)) for c in columns if (m := pat.match(c)))


def unpivot_slots(df: DataFrame, key: str, attributes: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per key and filled slot.

    ``attributes`` maps an output name to a column prefix; slot ``n`` is the
    set of columns ``prefix<n>``. A slot whose attributes are all null is
    dropped. ``slot`` holds the slot number.
    """
    slots = sorted(set().union(*[numbered_slots(df.columns, p) for p in attributes.values()]))
    structs = []
    for n in slots:
        fields = [(F.col(f"{p}{n}") if f"{p}{n}" in df.columns else F.lit(None)).alias(name)
                  for name, p in attributes.items()]
        structs.append(F.struct(F.lit(n).alias("slot"), *fields))
    exploded = df.select(key, *keep, F.inline(F.array(*structs)))
    any_filled = None
    for name in attributes:
        cond = F.col(name).isNotNull()
        any_filled = cond if any_filled is None else any_filled | cond
    return exploded.where(any_filled)


class NumberedQueueWarehouse:
    """Projects, locations and resource capacity of the numbered-slot feed."""

    def __init__(self, raw: DataFrame, gazetteer: DataFrame):
        self.gazetteer = gazetteer
        cleaned = raw.select(
            "*",
            F.concat_ws("-", F.lit("numbered"), trim_all(F.col("region")), trim_all(F.col("queue_id")))
            .alias("project_id"),
            vocab.canonical_market(F.col("region")).alias("power_market"),
            vocab.clean_queue_status(F.col("queue_status")).alias("_status"),
            trim_all(F.col("state")).alias("raw_state_name"))
        key_cols = ["poi_key", "capacity_mw_resource_1", "county_1", "raw_state_name", "utility_key",
                    "resource_type_1", "_status"]
        keyed = cleaned.select(
            "*",
            poi_token_key(F.col("point_of_interconnection")).alias("poi_key"),
            F.coalesce(F.col("utility"), F.col("power_market")).alias("utility_key"),
            vocab.status_rank(F.col("interconnection_status_lbnl")).alias("_rank"),
            parse_date_text("date_proposed").alias("_proposed"),
            parse_date_text("queue_date").alias("_queued"))
        # the surviving rows feed all three tables; they are written once to
        # the shared checkpoint folder instead of being recomputed for each
        survivors = materialize(relational.keep_best_per_key(
            keyed, key_cols, ["_proposed", "_rank", "_queued"], ["project_id"]))
        projects = survivors.select(
            "project_id", "power_market", "utility", "point_of_interconnection",
            F.col("_status").alias("queue_status"), "interconnection_status_lbnl",
            *[null_placeholder_years(parse_date_text(src)).alias(dst) for src, dst in DATE_COLUMNS.items()])
        self.projects = queue.build_readiness(projects, ic_status="interconnection_status_lbnl")
        self.survivors = survivors
        resources = unpivot_slots(survivors, "project_id",
                                  {"resource": "resource_type_", "capacity_mw": "capacity_mw_resource_"})
        self.capacity = (resources.where(F.col("resource").isNotNull())
                         .select("project_id", "slot",
                                 vocab.map_vocabulary(vocab.combine_resource(trim_all(F.col("resource"))),
                                                      on_unknown="pass").alias("resource"),
                                 F.col("capacity_mw").cast("double").alias("capacity_mw")))
        counties = (unpivot_slots(survivors, "project_id", {"raw_county_name": "county_"}, keep=["raw_state_name"])
                    .where(F.col("raw_county_name").isNotNull()))
        located = places.attach_resolved(counties, gazetteer)
        self.locations = relational.allocate_equal_shares(located, "project_id").select(
            "project_id", "slot", "raw_state_name", "raw_county_name", "state_id_fips", "county_id_fips",
            "geocoded_locality_name", "geocoded_locality_type", "share")

    def long(self, active_only: bool = False) -> DataFrame:
        """One row per project, resource slot and location, with names."""
        projects = self.projects
        if active_only:
            projects = projects.where(F.col("queue_status") == "active")
        states, counties = queue._place_names(self.gazetteer)
        n = self.gazetteer.count()
        rows = (projects.select("project_id", "power_market", "queue_status", "is_actionable", "is_nearly_certain")
                .join(self.capacity.select("project_id", "resource", "capacity_mw"), "project_id", "inner")
                .join(self.locations.select("project_id", "state_id_fips", "county_id_fips", "share"),
                      "project_id", "inner"))
        return (rows.join(relational.broadcast_if_small(states, n), "state_id_fips", "left")
                .join(relational.broadcast_if_small(counties, n), "county_id_fips", "left"))

    def tables(self) -> dict[str, DataFrame]:
        return {"numbered_projects": self.projects, "numbered_locations": self.locations,
                "numbered_capacity": self.capacity}


def build_numbered_queue(raw: DataFrame, gazetteer: DataFrame) -> NumberedQueueWarehouse:
    return NumberedQueueWarehouse(raw, gazetteer)


LONG_COLUMNS = ["source", "project_id", "power_market", "queue_status", "is_actionable", "is_nearly_certain",
                "resource", "capacity_mw", "share", "state_id_fips", "county_id_fips", "state_name",
                "county_name"]


def build_combined_long(primary_long: DataFrame, secondary_long: DataFrame, opposition: DataFrame,
                        secondary_markets: Sequence[str] = DEFAULT_SECONDARY_MARKETS) -> DataFrame:
    """Merge two queue feeds' long tables and add emissions and flags.

    ``primary_long`` needs ``power_market``; markets in ``secondary_markets``
    come from ``secondary_long`` only, the others from ``primary_long`` only,
    so no project is counted twice. A row has its location's share of the project's CO2.
    """
    first = (primary_long.where(~F.col("power_market").isin(*secondary_markets))
             .withColumn("source", F.lit("primary")).select(*LONG_COLUMNS))
    second = (secondary_long.where(F.col("power_market").isin(*secondary_markets))
              .withColumn("source", F.lit("secondary")).select(*LONG_COLUMNS))
    rows = first.unionByName(second)
    # hybrid: a project with storage and a generating resource (per-project
    # flags, aggregated map-side before the shuffle)
    kinds = (rows.groupBy("source", "project_id")
             .agg(F.max(F.col("resource").isin(*STORAGE_RESOURCES).cast("int")).alias("_storage"),
                  F.max((F.col("resource").isNotNull() & ~F.col("resource").isin(*STORAGE_RESOURCES))
                        .cast("int")).alias("_generation"))
             .select("source", "project_id", ((F.col("_storage") == 1) & (F.col("_generation") == 1))
                     .alias("is_hybrid")))
    restrictive = opposition.select(
        "county_id_fips",
        (F.col("ordinance_text").isNotNull() | F.coalesce(F.col("has_solar_ban"), F.lit(False))
         | F.coalesce(F.col("has_wind_ban"), F.lit(False))
         | F.coalesce(F.col("has_de_facto_ban"), F.lit(False))).alias("has_restrictive_ordinance"))
    return (rows.join(kinds, ["source", "project_id"], "left")
            .join(restrictive, "county_id_fips", "left")
            .select(*LONG_COLUMNS,
                    (F.col("capacity_mw") * F.col("share")).alias("mw_share_weighted"),
                    (proposed_co2e_tonnes(F.col("resource"), F.col("capacity_mw")) * F.col("share")).alias("co2e_tonnes_per_year"),
                    vocab.resource_class(F.col("resource")).alias("resource_class"),
                    "is_hybrid",
                    F.coalesce(F.col("has_restrictive_ordinance"), F.lit(False)).alias("has_restrictive_ordinance")))


def combined_long_for(spark: SparkSession, root: str, secondary_raw: DataFrame,
                      secondary_markets: Sequence[str] = DEFAULT_SECONDARY_MARKETS) -> DataFrame:
    """The combined long mart of the primary feed under ``root`` and a
    numbered-slot feed ``secondary_raw``."""
    primary = queue.QueueWarehouse.load(spark, root)
    primary_long = queue.build_long(primary).join(
        primary.projects.select("project_id", "power_market"), "project_id", "left")
    secondary = build_numbered_queue(secondary_raw, primary.gazetteer).long()
    opposition = ordinances.county_opposition_mart(spark, root)
    return build_combined_long(primary_long, secondary, opposition, secondary_markets)
