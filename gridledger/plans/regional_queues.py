"""Regional interconnection queues in their own layouts, harmonized into
projects, locations and resource capacity.

Each region has a rule set (``RegionRules``): which raw column holds each
standard field, how its status words map to queue statuses, and which
interconnection statuses make an active project actionable or nearly
certain. Every region is harmonized with the same column expressions and
the regions are stacked, so adding a region adds rules, not code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions import vocab
from gridledger.functions.dates import null_placeholder_years, parse_date_text
from gridledger.functions.text import trim_all
from gridledger.operators import places, relational
from gridledger.plans.release import store_tables
from gridledger.sources.tables import read_table

#: Standard fields every region maps its raw columns to.
FIELDS = ["queue_id", "project_name", "status", "interconnection_status", "queue_date",
          "proposed_completion_date", "withdrawn_date", "actual_completion_date", "capacity_mw", "resource",
          "state", "county", "utility"]
DATE_FIELDS = ["queue_date", "proposed_completion_date", "withdrawn_date", "actual_completion_date"]

#: Codes of New York's coastal counties, whose wind projects are offshore.
COASTAL_NEW_YORK_COUNTIES = ["36047", "36059", "36061", "36081", "36085", "36103"]


@dataclass(frozen=True)
class RegionRules:
    """How one region's layout maps to the standard fields.

    ``columns`` maps standard field -> raw column (missing fields are null);
    ``statuses`` maps a lower-cased raw status to a queue status; a status
    not listed fails the job. ``actionable`` and ``nearly_certain`` list
    interconnection statuses (compared lower-cased).
    """
    region: str
    columns: Mapping[str, str]
    statuses: Mapping[str, str]
    actionable: Sequence[str] = ()
    nearly_certain: Sequence[str] = ()
    county_delimiter: str = r"[,/;]"


def harmonize_region(raw: DataFrame, rules: RegionRules) -> DataFrame:
    """One region's rows in the standard fields, with region, project id,
    queue status and readiness (null unless active)."""
    def field(name):
        src = rules.columns.get(name)
        # raw headers may hold dots or spaces, so the name is quoted
        quoted = "`" + src.replace("`", "``") + "`" if src else None
        return (F.col(quoted) if src else F.lit(None)).cast("string").alias(name)

    std = raw.select(*[field(f) for f in FIELDS])
    status_key = F.lower(trim_all(F.col("status")))
    mapped = vocab.lookup(status_key, {k.lower(): v for k, v in rules.statuses.items()})
    queue_status = F.when(mapped.isNotNull(), mapped).otherwise(F.raise_error(F.concat(
        F.lit(f"unmapped {rules.region} status: "), F.coalesce(F.col("status"), F.lit("null")))).cast("string"))
    ic = F.lower(trim_all(F.col("interconnection_status")))
    active = F.col("queue_status") == "active"
    out = std.select(
        F.lit(rules.region).alias("region"),
        F.concat_ws("-", F.lit(rules.region.lower()), trim_all(F.col("queue_id"))).alias("project_id"),
        *[c for c in FIELDS if c not in DATE_FIELDS and c != "capacity_mw"],
        F.col("capacity_mw").try_cast("double").alias("capacity_mw"),
        *[null_placeholder_years(parse_date_text(c)).alias(c) for c in DATE_FIELDS],
        queue_status.alias("queue_status"),
        F.split(F.col("county"), rules.county_delimiter).alias("county_items"))
    return out.withColumns({
        "is_actionable": F.when(active, F.coalesce(ic.isin(*[s.lower() for s in rules.actionable]), F.lit(False))),
        "is_nearly_certain": F.when(active, F.coalesce(ic.isin(*[s.lower() for s in rules.nearly_certain]),
                                                       F.lit(False))),
    })


def build_regional_queues(raw_by_region: Mapping[str, DataFrame], rules: Mapping[str, RegionRules],
                          gazetteer: DataFrame) -> dict[str, DataFrame]:
    """Projects, locations (equal shares) and capacity of all regions.

    Locations split the county text on the region's delimiter and resolve
    against the gazetteer. Onshore wind of a project located in a coastal
    New York county becomes offshore wind.
    """
    stacked = None
    for region, raw in raw_by_region.items():
        part = harmonize_region(raw, rules[region])
        stacked = part if stacked is None else stacked.unionByName(part)
    projects = stacked.select("project_id", "region", "queue_id", "project_name", "utility", "queue_status",
                              "interconnection_status", *DATE_FIELDS, "is_actionable", "is_nearly_certain")
    counties = stacked.select("project_id", trim_all(F.col("state")).alias("raw_state_name"),
                              F.explode_outer("county_items").alias("raw_county_name"))
    counties = counties.select("project_id", "raw_state_name",
                               F.when(trim_all(F.col("raw_county_name")) != "", trim_all(F.col("raw_county_name")))
                               .alias("raw_county_name")).distinct()
    located = places.attach_resolved(counties, gazetteer)
    locations = relational.allocate_equal_shares(located, "project_id")
    coastal = (locations.where(F.col("county_id_fips").isin(*COASTAL_NEW_YORK_COUNTIES))
               .select("project_id").distinct().withColumn("_coastal", F.lit(True)))
    resource = vocab.map_vocabulary(vocab.combine_resource(trim_all(F.col("resource"))), on_unknown="pass")
    capacity = (stacked.select("project_id", resource.alias("resource"), "capacity_mw")
                .join(coastal, "project_id", "left")
                .select("project_id",
                        F.when(F.coalesce(F.col("_coastal"), F.lit(False)) & (F.col("resource") == "Onshore Wind"),
                               F.lit("Offshore Wind")).otherwise(F.col("resource")).alias("resource"),
                        "capacity_mw"))
    return {"regional_projects": projects, "regional_locations": locations, "regional_capacity": capacity}


_STATUSES = {"active": "active", "withdrawn": "withdrawn", "completed": "operational", "done": "operational",
             "legacy: done": "operational", "in service": "operational", "under construction": "active",
             "suspended": "suspended"}


#: Layouts of the seven regions. ``stage`` is the state of the interconnection agreement or, where
#: there is none yet, of the facilities study.
REGIONS = {rules.region: rules for rules in [
    RegionRules("MISO", {
        "queue_id": "projectNumber", "status": "applicationStatus", "queue_date": "queueDate",
        "capacity_mw": "summerNetMW", "county": "county", "state": "state", "resource": "fuelType",
        "interconnection_status": "studyPhase",
    }, _STATUSES, actionable=["Phase 2", "Phase 3"], nearly_certain=["GIA"]),
    RegionRules("PJM", {
        "queue_id": "Project ID", "status": "Status", "queue_date": "Submitted Date", "capacity_mw": "MFO",
        "county": "County", "state": "State", "resource": "Fuel", "interconnection_status": "stage",
    }, _STATUSES, actionable=["study Document Posted", "agreement In Progress"],
        nearly_certain=["agreement Document Posted"]),
    RegionRules("CAISO", {
        "queue_id": "Queue Position", "status": "Application Status", "queue_date": "Queue Date",
        "capacity_mw": "Net MWs to Grid", "county": "County", "state": "State", "resource": "Fuel-1",
        "interconnection_status": "stage",
    }, _STATUSES, actionable=["study Complete", "agreement In Progress"], nearly_certain=["agreement Executed"]),
    RegionRules("ERCOT", {
        "queue_id": "INR", "status": "Status", "queue_date": "Screening Study Started", "capacity_mw": "Capacity (MW)",
        "county": "County", "state": "State", "resource": "Technology", "interconnection_status": "GIM Study Phase",
    }, _STATUSES, actionable=["SS Completed, FIS Started, No IA", "SS Completed, FIS Completed, No IA"],
        nearly_certain=["SS Completed, FIS Not Started, IA", "SS Completed, FIS Started, IA",
                        "SS Completed, FIS Completed, IA"]),
    RegionRules("SPP", {
        "queue_id": "Generation Interconnection Number", "status": "Lifecycle", "queue_date": "Request Received",
        "capacity_mw": "Capacity", "county": "Nearest Town or County", "state": "State", "resource": "Generation Type",
        "interconnection_status": "Status (Original)",
    }, _STATUSES, actionable=["DISIS STAGE", "FACILITY STUDY STAGE"],
        nearly_certain=["IA PENDING", "IA FULLY EXECUTED/ON SCHEDULE", "IA FULLY EXECUTED/ON SUSPENSION"]),
    RegionRules("NYISO", {
        "queue_id": "Queue Pos.", "status": "Project Status", "queue_date": "Date of IR", "capacity_mw": "SP (MW)",
        "county": "County", "state": "State", "resource": "Type/ Fuel", "interconnection_status": "S",
    }, _STATUSES, actionable=["6", "7", "8", "9", "10"],
        nearly_certain=["11", "11C", "12", "12C", "13", "13C", "15", "15C"]),
    RegionRules("ISONE", {
        "queue_id": "QP", "status": "Status", "queue_date": "Requested", "capacity_mw": "Net MW", "county": "County",
        "state": "ST", "resource": "Fuel Type", "interconnection_status": "stage",
    }, _STATUSES, actionable=["study Document Posted", "agreement In Progress"], nearly_certain=["agreement Executed"]),
]}
#: Fields that hold the states of study and agreement where a region lists both.
STAGES = {"PJM": ("Facilities Study Status", "Interconnection Agreement Status"),
          "CAISO": ("Facilities Study Status", "Interconnection Agreement Status"),
          "ISONE": ("FS", "I39")}


def iso_queues_load(spark: SparkSession, root: str) -> DataFrame:
    """Write projects, locations and capacity of seven regional queues; returns the rows of each."""
    stored = read_table(spark, root, "source_answers")
    regions = {}
    for region, rules in REGIONS.items():
        study, agreement = STAGES.get(region, (None, None))
        fields = [c for c in [*rules.columns.values(), study, agreement] if c and c != "stage"]
        record = F.from_json("answer", "map<string,string>")
        raw = (stored.where((F.col("source") == region) & F.col("answer").isNotNull()).select(record.alias("record"))
               .select(*[F.col("record")[c].alias(c) for c in fields]))
        if study:
            raw = raw.withColumn("stage", F.coalesce(F.concat(F.lit("agreement "), F.col(agreement)),
                                                     F.concat(F.lit("study "), F.col(study))))
        regions[region] = raw
    return store_tables(spark, build_regional_queues(regions, REGIONS, read_table(spark, root, "place_gazetteer")))


#: Statuses of records that wait for their connection, beside "active".
WAITING = {"MISO": ["Done", "Pending Transfer"],
           "PJM": ["Under Construction", "Engineering and Procurement", "Confirmed", "Pending"]}
#: Stages of regions that list one: those that make a record actionable, and nearly certain.
ACTIONABLE = {"MISO": ["Phase 2", "Phase 3"], "SPP": ["DISIS STAGE", "FACILITY STUDY STAGE"],
              "ERCOT": ["SS Completed, FIS Started, No IA", "SS Completed, FIS Completed, No IA"],
              "NYISO": ["6", "7", "8", "9", "10"]}
NEARLY_CERTAIN = {"MISO": ["GIA"], "SPP": ["IA PENDING", "IA FULLY EXECUTED/ON SCHEDULE"],
                  "NYISO": ["11", "12", "13", "15", "11C", "12C", "13C", "15C"]}
#: What a finished study or agreement is called in regions that list both.
FINISHED = {"CAISO": ["Executed", "Complete"], "PJM": ["Document Posted"], "ISONE": ["Document Posted", "Executed"]}


def build_outlook(answers: DataFrame) -> DataFrame:
    """Count and megawatts of active, actionable and nearly certain records per region and resource class."""
    record = answers.where(F.col("source").isin(*REGIONS) & F.col("answer").isNotNull()).select(
        F.col("source").alias("region"), F.from_json("answer", "map<string,string>").alias("record"))

    def field(columns: Mapping[str, str]):
        return trim_all(F.try_element_at("record", vocab.lookup(F.col("region"), columns)))

    def standard(name):
        return field({region: rules.columns[name] for region, rules in REGIONS.items() if name in rules.columns})

    def listed(column: str, values: Mapping[str, Sequence[str]]):
        own = [(F.col("region") == region) & F.col(column).isin(*[v.lower() for v in few]) for region, few in values.items()]
        return F.coalesce(F.greatest(*own), F.lit(False))

    rows = record.select(
        "region", vocab.resource_class(vocab.map_vocabulary(vocab.combine_resource(standard("resource")), on_unknown="pass"))
        .alias("resource_class"), F.coalesce(standard("capacity_mw").try_cast("double"), F.lit(0.0)).alias("mw"),
        F.lower(standard("status")).alias("status"), F.lower(standard("interconnection_status")).alias("stage"),
        *[F.lower(field({region: both[k] for region, both in STAGES.items()})).alias(name)
          for k, name in enumerate(("study", "agreement"))])
    signed = F.coalesce((F.col("region") == "ERCOT") & F.col("stage").endswith(", ia"), F.lit(False))
    agreed = listed("agreement", FINISHED)
    active = rows.where((F.col("status") == "active") | listed("status", WAITING)).select("*", F.lit(True).alias("active"), (
        listed("stage", ACTIONABLE) | (listed("study", FINISHED) & ~agreed)).alias("actionable"), (
        listed("stage", NEARLY_CERTAIN) | signed | agreed).alias("nearly_certain"))
    return active.groupBy("region", "resource_class").agg(*[
        x for name in ("active", "actionable", "nearly_certain")
        for x in (F.count_if(name).alias(f"n_{name}"), F.sum(F.when(F.col(name), F.col("mw")).otherwise(0.0)).alias(f"{name}_mw"))])


def regional_queue_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Active, actionable and nearly certain megawatts in the seven regional queues."""
    return build_outlook(read_table(spark, root, "source_answers"))
