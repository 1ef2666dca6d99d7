"""Offshore wind tables, queue view and port exposure on small rows built
here, checked against hand-computed values."""

import datetime as dt

import pytest

from gridledger.plans import offshore

GAZ = ("state_id_fips string, state_name string, state_abbrev string, place_name string, place_type string, "
       "county_name string, county_id_fips string")
PROJECTS = ("project_id long, name string, developer string, capacity_mw double, construction_status string, "
            "proposed_completion_year long, cable_landing_ids string, port_ids string, staging_ids string")
LOCATIONS = "location_id long, raw_city string, raw_county string, raw_state string, why_of_interest string"


@pytest.fixture(scope="module")
def gazetteer(spark):
    return spark.createDataFrame([
        ("01", "Alpha", "AL", "Alpha", "state", None, None),
        ("01", "Alpha", "AL", "Oak County", "county", "Oak County", "01001"),
        ("01", "Alpha", "AL", "Elm County", "county", "Elm County", "01003"),
        ("01", "Alpha", "AL", "Harbor", "city", "Elm County", "01003"),
    ], GAZ)


@pytest.fixture(scope="module")
def tables(spark, gazetteer):
    projects = spark.createDataFrame([
        (1, "North", "Dev A", 800.0, "Construction underway", 2027, "10; 11", "10, 12", None),
        (2, "South", "Dev B", 400.0, None, 2030, "11", "12", "12"),
        (3, "East", "Dev C", 100.0, "Online", 2020, None, "99", None),
    ], PROJECTS)
    locations = spark.createDataFrame([
        (10, None, "Oak", "AL", "cable"),
        (11, "Harbor", None, "AL", "cable"),
        (12, "Harbor", "Nowhere", "AL", "port"),
    ], LOCATIONS)
    return offshore.build_offshore_wind(projects, locations, gazetteer)


def test_projects_and_locations(tables):
    p = {r.project_id: r for r in tables["offshore_wind_projects"].collect()}
    assert (p[1].queue_status, p[1].is_nearly_certain, p[1].is_actionable) == ("active", True, False)
    assert (p[2].construction_status, p[2].queue_status, p[2].is_actionable) == ("TBD", "active", False)
    assert p[3].queue_status == "completed"
    loc = {r.location_id: r.county_id_fips for r in tables["offshore_wind_locations"].collect()}
    # a county name wins; the city fills in where the county gives no code
    assert loc == {10: "01001", 11: "01003", 12: "01003"}
    links = sorted(tuple(r) for r in tables["offshore_wind_port_association"].collect())
    assert links == [(1, 10), (1, 12), (2, 12), (3, 99)]
    checks = {r.table_name: r.violations for r in tables["checks"].collect()}
    assert checks["offshore_wind_port_association"] == 1 and checks["offshore_wind_cable_landing_association"] == 0


def test_unmapped_status_fails(spark, gazetteer):
    projects = spark.createDataFrame([(1, "X", "D", 1.0, "Dreaming", 2030, None, None, None)], PROJECTS)
    locations = spark.createDataFrame([], LOCATIONS)
    with pytest.raises(Exception):
        offshore.build_offshore_wind(projects, locations, gazetteer)["offshore_wind_projects"].collect()


def test_offshore_as_queue(tables, gazetteer):
    rows = {(r.project_id, r.county_id_fips): r for r in offshore.build_offshore_as_queue(tables, gazetteer).collect()}
    assert set(rows) == {(1, "01001"), (1, "01003"), (2, "01003"), (3, None)}
    assert rows[(3, None)].share == 1.0  # no landing, yet still a project
    assert rows[(1, "01001")].share == 0.5 and rows[(2, "01003")].share == 1.0
    assert rows[(1, "01001")].proposed_completion_date == dt.date(2027, 1, 1)
    assert rows[(1, "01001")].resource == "Offshore Wind" and rows[(1, "01001")].co2e_tonnes_per_year == 0.0


def test_county_exposure_counts_full_project_at_each_port(tables):
    got = {r.county_id_fips: (r.offshore_wind_capacity_mw_via_ports, r.offshore_wind_interest_type)
           for r in offshore.build_offshore_county_exposure(tables).collect()}
    assert got == {"01001": (800.0, "cable"), "01003": (1200.0, "cable,port")}
