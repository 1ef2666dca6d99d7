"""Regional queue layouts harmonized by rule sets, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from gridledger.plans import regional_queues as rq

GAZ = ("state_id_fips string, state_name string, state_abbrev string, place_name string, place_type string, "
       "county_name string, county_id_fips string")


@pytest.fixture(scope="module")
def gazetteer(spark):
    return spark.createDataFrame([
        ("36", "New York", "NY", "New York", "state", None, None),
        ("36", "New York", "NY", "Suffolk County", "county", "Suffolk County", "36103"),
        ("36", "New York", "NY", "Erie County", "county", "Erie County", "36029"),
        ("48", "Texas", "TX", "Texas", "state", None, None),
        ("48", "Texas", "TX", "Oak County", "county", "Oak County", "48001"),
        ("48", "Texas", "TX", "Elm County", "county", "Elm County", "48003"),
    ], GAZ)


RULES = {
    "NYISO": rq.RegionRules(
        region="NYISO",
        columns={"queue_id": "Queue Pos.", "project_name": "Project Name", "status": "S",
                 "interconnection_status": "S", "capacity_mw": "SP (MW)", "resource": "Type",
                 "state": "State", "county": "County", "queue_date": "Date of IR"},
        statuses={"11": "active", "12": "active", "6": "active", "0": "withdrawn", "14": "operational"},
        actionable=["6", "7", "8", "9", "10"], nearly_certain=["11", "12", "13", "15"]),
    "ERCOT": rq.RegionRules(
        region="ERCOT",
        columns={"queue_id": "INR", "project_name": "Project", "status": "Status",
                 "interconnection_status": "IA Signed", "capacity_mw": "MW", "resource": "Fuel",
                 "state": "St", "county": "Counties", "proposed_completion_date": "COD"},
        statuses={"active": "active", "cancelled": "withdrawn"},
        nearly_certain=["yes"]),
}


def test_regions_harmonized(spark, gazetteer):
    nyiso = spark.createDataFrame([
        ("1001", "Sea Breeze", "11", "800", "Onshore Wind", "NY", "Suffolk", "2020-01-01"),
        ("1002", "Inland", "6", "100", "Onshore Wind", "NY", "Erie", "2021-01-01"),
        ("1003", "Gone", "0", "50", "Solar", "NY", "Erie", "TBD"),
    ], "`Queue Pos.` string, `Project Name` string, S string, `SP (MW)` string, Type string, State string, "
       "County string, `Date of IR` string")
    ercot = spark.createDataFrame([
        ("21INR0001", "Two counties", "Active", "Yes", 300.0, "Solar", "TX", "Oak / Elm", "2025-06-01"),
        ("21INR0002", "Nowhere", "Cancelled", None, 10.0, "Battery Storage", "TX", None, None),
    ], "INR string, Project string, Status string, `IA Signed` string, MW double, Fuel string, St string, "
       "Counties string, COD string")
    out = rq.build_regional_queues({"NYISO": nyiso, "ERCOT": ercot}, RULES, gazetteer)
    p = {r.project_id: r for r in out["regional_projects"].collect()}
    assert set(p) == {"nyiso-1001", "nyiso-1002", "nyiso-1003", "ercot-21INR0001", "ercot-21INR0002"}
    assert (p["nyiso-1001"].is_nearly_certain, p["nyiso-1002"].is_actionable) == (True, True)
    assert p["nyiso-1003"].queue_status == "withdrawn" and p["nyiso-1003"].is_actionable is None
    assert p["nyiso-1003"].queue_date is None
    assert p["ercot-21INR0001"].is_nearly_certain and p["ercot-21INR0002"].queue_status == "withdrawn"
    cap = {r.project_id: r.resource for r in out["regional_capacity"].collect()}
    assert cap["nyiso-1001"] == "Offshore Wind" and cap["nyiso-1002"] == "Onshore Wind"
    locs = out["regional_locations"].where(F.col("project_id") == "ercot-21INR0001").collect()
    assert sorted(r.county_id_fips for r in locs) == ["48001", "48003"] and {r.share for r in locs} == {0.5}
    none = out["regional_locations"].where(F.col("project_id") == "ercot-21INR0002").collect()
    assert len(none) == 1 and none[0].county_id_fips is None and none[0].share == 1.0


def test_unmapped_status_fails(spark, gazetteer):
    ercot = spark.createDataFrame([("X1", "P", "Dormant", None, 1.0, "Solar", "TX", "Oak", None)],
                                  "INR string, Project string, Status string, `IA Signed` string, MW double, "
                                  "Fuel string, St string, Counties string, COD string")
    with pytest.raises(Exception):
        rq.build_regional_queues({"ERCOT": ercot}, RULES, gazetteer)["regional_projects"].collect()


@pytest.mark.parametrize("region,phases", [
    ("MISO", {"Phase 1": "", "Phase 2": "actionable", "Phase 3": "actionable", "GIA": "certain"}),
    ("ERCOT", {"SS Completed, FIS Not Started, No IA": "", "SS Completed, FIS Started, No IA": "actionable",
               "SS Completed, FIS Completed, No IA": "actionable", "SS Completed, FIS Not Started, IA": "certain",
               "SS Completed, FIS Started, IA": "certain", "SS Completed, FIS Completed, IA": "certain"}),
    ("SPP", {"DISIS STAGE": "actionable", "FACILITY STUDY STAGE": "actionable", "IA PENDING": "certain", "ERAS": "",
             "IA FULLY EXECUTED/ON SCHEDULE": "certain", "IA FULLY EXECUTED/ON SUSPENSION": "certain", None: ""}),
    ("NYISO", {"5": "", "5C": "", "6": "actionable", "10": "actionable", "10C": "", "11": "certain", "11C": "certain",
               "12C": "certain", "13": "certain", "14": "", "15": "certain", "15C": "certain"}),
])
def test_readiness_of_every_phase(spark, region, phases):
    rules = rq.REGIONS[region]
    names = [rules.columns[c] for c in ("queue_id", "status", "interconnection_status")]
    rows = [(str(k), "Active", phase) for k, phase in enumerate(phases)]
    raw = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    for name in set(rules.columns.values()) - set(names):
        raw = raw.withColumn(name, F.lit(None).cast("string"))
    got = {r.interconnection_status: "certain" if r.is_nearly_certain else "actionable" if r.is_actionable else ""
           for r in rq.harmonize_region(raw, rules).collect()}
    assert got == phases
