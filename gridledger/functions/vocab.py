"""Vocabularies: canonical labels, rank tables and code maps.

Each is plain data with a helper that turns it into a literal map or an
``isin`` test, so the lookups stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.text import trim_all


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def literal_map(mapping: Mapping) -> Column:
    """A literal map column, built in the JVM from one SQL expression."""
    return F.expr("map(" + ", ".join(f"{_sql_literal(k)}, {_sql_literal(v)}" for k, v in mapping.items()) + ")")


def lookup(col: Column, mapping: Mapping) -> Column:
    """Null-safe map lookup (missing keys and null input give null)."""
    return F.try_element_at(literal_map(mapping), col)


# Queue feed -----------------------------------------------------------------

#: Progress rank of the interconnection status, used to break ties between
#: re-filed copies of one project; any other status ranks -1.
STATUS_RANK = {
    "Not Started": 0, "Feasibility Study": 1, "System Impact Study": 2, "Facility Study": 3,
    "Phase 4 Study": 4, "IA Pending": 5, "IA Executed": 6, "Construction": 7, "Operational": 13,
}
UNKNOWN_RANK = -1

#: Interconnection statuses that make an active project actionable, and
#: those that make it nearly certain.
ACTIONABLE_STATUSES = ["Facility Study", "System Impact Study", "Phase 4 Study", "IA Pending"]
NEARLY_CERTAIN_STATUSES = ["Construction", "IA Executed", "Operational"]

#: Canonical spellings of the power markets.
POWER_MARKETS = ["PJM", "MISO", "ERCOT", "CAISO", "SPP", "NYISO", "ISONE", "West", "Southeast"]

#: Queue statuses allowed in the warehouse.
QUEUE_STATUSES = ["active", "withdrawn", "operational", "suspended"]

#: Canonical resource labels; each maps to itself.
RESOURCES = ["Solar", "Onshore Wind", "Offshore Wind", "Battery Storage", "Natural Gas", "Hydro",
             "Nuclear", "Geothermal", "Coal", "Oil", "Unknown"]
#: Combined labels that stand for one resource.
RESOURCE_SYNONYMS = {"Battery + Solar": "Solar", "Solar + Wind": "Onshore Wind"}

#: Resources that are not renewable; every other non-null resource keeps a
#: county in the clean-capacity mart.
FOSSIL_RESOURCES = ["Natural Gas", "Coal", "Oil"]
NON_RENEWABLE_RESOURCES = FOSSIL_RESOURCES + ["Unknown"]

#: Resource classes used by flow and stock reports.
CLEAN_RESOURCES = ["Solar", "Onshore Wind", "Offshore Wind", "Battery Storage", "Hydro",
                   "Geothermal", "Nuclear"]


def canonical_market(col: Column) -> Column:
    t = trim_all(col)
    return F.coalesce(lookup(F.lower(t), {m.lower(): m for m in POWER_MARKETS}), t)


def clean_queue_status(col: Column) -> Column:
    """Trim all white space and lower-case; a missing status means withdrawn."""
    return F.coalesce(F.lower(trim_all(col)), F.lit("withdrawn"))


def status_rank(col: Column) -> Column:
    return F.coalesce(lookup(col, STATUS_RANK), F.lit(UNKNOWN_RANK)).cast("int")


def combine_resource(col: Column) -> Column:
    """Map combined labels to their single resource; others pass."""
    return F.coalesce(lookup(col, RESOURCE_SYNONYMS), col)


def map_vocabulary(col: Column, canonical=RESOURCES, synonyms=RESOURCE_SYNONYMS,
                   null_label: str | None = "Unknown", on_unknown: str = "null") -> Column:
    """Canonical label of a raw label.

    ``on_unknown``: ``"null"`` gives null for unknown labels, ``"pass"`` keeps
    them, ``"raise"`` fails the job on the first one.
    """
    mapping = {c: c for c in canonical}
    mapping.update(synonyms)
    hit = lookup(col, mapping)
    if on_unknown == "null":
        miss = F.lit(None).cast("string")
    elif on_unknown == "pass":
        miss = col
    elif on_unknown == "raise":
        miss = F.raise_error(F.concat(F.lit("unknown label: "), col)).cast("string")
    else:
        raise ValueError(f"on_unknown must be null, pass or raise, not {on_unknown!r}")
    nulls = F.lit(null_label) if null_label is not None else F.lit(None).cast("string")
    return F.when(col.isNull(), nulls).when(hit.isNotNull(), hit).otherwise(miss)


def resource_class(col: Column) -> Column:
    """clean, fossil or other."""
    return (F.when(col.isin(*CLEAN_RESOURCES), "clean")
            .when(col.isin(*FOSSIL_RESOURCES), "fossil")
            .otherwise("other"))


# Generator report -----------------------------------------------------------

#: Numeric generator status by report code: planned stages 1-6, existing 7,
#: retired 8, indefinitely postponed 98, cancelled 99.
GENERATOR_STATUS_CODES = {
    "P": 1, "L": 2, "T": 3, "U": 4, "V": 5, "TS": 6,
    "OA": 7, "OP": 7, "OS": 7, "SB": 7,
    "RE": 8, "IP": 98, "OT": 99,
}
GENERATOR_STATUS_LABELS = {
    1: "planned, regulatory approvals not initiated",
    2: "planned, regulatory approvals pending",
    3: "planned, regulatory approvals received",
    4: "under construction, less than half complete",
    5: "under construction, more than half complete",
    6: "construction complete, not yet in operation",
    7: "existing",
    8: "retired",
    98: "indefinitely postponed",
    99: "cancelled",
}
EXISTING_STATUS_CODES = ["OP", "SB", "OS", "OA"]


def generator_status_code(col: Column) -> Column:
    return lookup(col, GENERATOR_STATUS_CODES).cast("long")


def classify_milestones(status: Column, impact_study_done: Column, facility_study_done: Column,
                        agreement_done: Column) -> tuple[Column, Column]:
    """(is_actionable, is_nearly_certain) of a queue project from study
    milestones: nearly certain when the interconnection agreement is done,
    actionable when either study is done and the agreement is not. Both are
    null unless the project is active; a null milestone counts as not done."""
    active = status == "active"
    done = F.coalesce(agreement_done, F.lit(False))
    study = F.coalesce(impact_study_done, F.lit(False)) | F.coalesce(facility_study_done, F.lit(False))
    return F.when(active, study & ~done), F.when(active, done)
