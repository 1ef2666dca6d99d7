"""The numbered-slot queue layout and the two-feed merge, on small rows
built here."""

import pytest
from pyspark.sql import functions as F

from gridledger.plans import numbered_queue as nq

RAW = ("queue_id string, region string, utility string, point_of_interconnection string, queue_status string, "
       "interconnection_status_lbnl string, queue_date string, date_proposed string, date_withdrawn string, "
       "date_operational string, state string, county_1 string, county_2 string, county_4 string, "
       "resource_type_1 string, capacity_mw_resource_1 double, resource_type_2 string, "
       "capacity_mw_resource_2 double")

GAZ = ("state_id_fips string, state_name string, state_abbrev string, place_name string, place_type string, "
       "county_name string, county_id_fips string")


@pytest.fixture(scope="module")
def gazetteer(spark):
    return spark.createDataFrame([
        ("01", "Alpha", "AL", "Alpha", "state", None, None),
        ("01", "Alpha", "AL", "Oak County", "county", "Oak County", "01001"),
        ("01", "Alpha", "AL", "Elm County", "county", "Elm County", "01003"),
        ("01", "Alpha", "AL", "Ash County", "county", "Ash County", "01005"),
    ], GAZ)


def test_slots_are_read_in_numeric_order():
    cols = ["county_10", "county_2", "county_1", "county_x", "other_3"]
    assert nq.numbered_slots(cols, "county_") == [1, 2, 10]


def test_unpivot_keeps_every_filled_slot(spark):
    df = spark.createDataFrame([("a", "x", None, "z"), ("b", None, None, None)],
                               "k string, c_1 string, c_2 string, c_11 string")
    got = sorted((r.k, r.slot, r.v) for r in nq.unpivot_slots(df, "k", {"v": "c_"}).collect())
    assert got == [("a", 1, "x"), ("a", 11, "z")]


def test_numbered_warehouse(spark, gazetteer):
    raw = spark.createDataFrame([
        # three counties in slots 1, 2 and 4; a battery in slot 2
        ("1", " west ", "U1", "Sub A", "Active", "IA Executed", "2020-01-01", "2025-06-01", None, None, "AL",
         "Oak", "Elm", "Ash", "Solar", 100.0, "Battery Storage", 50.0),
        # a re-filed copy of project 1 with an earlier proposed date loses
        ("2", "West", "U1", "A Sub", "active", "IA Executed", "2020-01-01", "2024-06-01", None, None, "AL",
         "Oak", "Elm", "Ash", "Solar", 100.0, None, None),
        # no status means withdrawn; no county at all
        ("3", "Southeast", None, "Sub C", None, None, "TBD", None, None, None, "AL",
         None, None, None, "Natural Gas", 300.0, None, None),
    ], RAW)
    wh = nq.build_numbered_queue(raw, gazetteer)
    projects = {r.project_id: r for r in wh.projects.collect()}
    assert set(projects) == {"numbered-west-1", "numbered-Southeast-3"}
    p1 = projects["numbered-west-1"]
    assert p1.power_market == "West" and p1.queue_status == "active" and p1.is_nearly_certain
    assert projects["numbered-Southeast-3"].queue_status == "withdrawn"
    assert projects["numbered-Southeast-3"].is_actionable is None
    locs = wh.locations.where(F.col("project_id") == "numbered-west-1").collect()
    assert sorted(r.county_id_fips for r in locs) == ["01001", "01003", "01005"]
    assert sum(r.share for r in locs) == pytest.approx(1.0)
    cap = sorted((r.project_id, r.resource, r.capacity_mw) for r in wh.capacity.collect())
    assert cap == [("numbered-Southeast-3", "Natural Gas", 300.0), ("numbered-west-1", "Battery Storage", 50.0),
                   ("numbered-west-1", "Solar", 100.0)]


def test_combined_takes_each_market_from_one_feed(spark):
    cols = ("project_id string, power_market string, queue_status string, is_actionable boolean, "
            "is_nearly_certain boolean, resource string, capacity_mw double, share double, state_id_fips string, "
            "county_id_fips string, state_name string, county_name string")
    primary = spark.createDataFrame([
        ("a", "PJM", "active", True, False, "Solar", 10.0, 1.0, "01", "01001", "Alpha", "Oak County"),
        ("a", "PJM", "active", True, False, "Battery Storage", 5.0, 1.0, "01", "01001", "Alpha", "Oak County"),
        ("b", "West", "active", False, False, "Solar", 99.0, 1.0, "01", "01003", "Alpha", "Elm County"),
    ], cols)
    secondary = spark.createDataFrame([
        ("x", "West", "active", False, False, "Natural Gas", 200.0, 0.5, "01", "01003", "Alpha", "Elm County"),
        ("x", "West", "active", False, False, "Natural Gas", 200.0, 0.5, "01", "01005", "Alpha", "Ash County"),
        ("y", "PJM", "active", False, False, "Solar", 1.0, 1.0, "01", "01001", "Alpha", "Oak County"),
    ], cols)
    opposition = spark.createDataFrame([("01003", None, None, True, None)],
                                       "county_id_fips string, ordinance_text string, has_solar_ban boolean, "
                                       "has_wind_ban boolean, has_de_facto_ban boolean")
    out = nq.build_combined_long(primary, secondary, opposition).collect()
    got = {(r.source, r.project_id, r.resource, r.county_id_fips): r for r in out}
    assert set(got) == {("primary", "a", "Solar", "01001"), ("primary", "a", "Battery Storage", "01001"),
                        ("secondary", "x", "Natural Gas", "01003"), ("secondary", "x", "Natural Gas", "01005")}
    assert got[("primary", "a", "Solar", "01001")].is_hybrid
    x3 = got[("secondary", "x", "Natural Gas", "01003")]
    assert not x3.is_hybrid and x3.has_restrictive_ordinance and x3.mw_share_weighted == 100.0
    assert x3.co2e_tonnes_per_year > 0 and x3.resource_class == "fossil"
    assert not got[("secondary", "x", "Natural Gas", "01005")].has_restrictive_ordinance
