"""Fossil infrastructure tables and the proposed-projects mart on small rows
built here, checked against hand-computed values."""

import pytest

from gridledger.plans import infrastructure as infra

FACILITIES = ("facility_id long, facility_name string, raw_street_address string, raw_city string, "
              "raw_zip_code string, county_id_fips string, latitude double, longitude double")
PROJECTS = ("project_id long, project_name string, operating_status string, greenhouse_gases_co2e_tpy string, "
            "nitrogen_oxides_nox_tpy double")


@pytest.fixture(scope="module")
def tables(spark):
    facilities = spark.createDataFrame([
        (1, "Plant A", "1 Main St", "Oakville", "00001", "1001", 30.0, -90.0),
        (2, "Plant B", None, "Elmtown", None, "01003", 31.0, -91.0),
    ], FACILITIES)
    projects = spark.createDataFrame([
        (10, "Expansion", "Proposed", "1000", 10.0),
        (11, "New line", " Operating ", "500", None),
        (12, "Unknown", None, "200", None),
        (13, "Odd", "Pre-construction", "n/a", 4.0),
    ], PROJECTS)
    permits = spark.createDataFrame([(100, "first permit"), (101, "second permit")],
                                    "air_construction_id long, description_or_purpose string")
    fp = spark.createDataFrame([(1, 10), (2, 10), (2, 13), (9, 13), (1, 99)], "facility_id long, project_id long")
    pp = spark.createDataFrame([(10, 100), (10, 101), (13, 555)], "project_id long, air_construction_id long")
    return infra.build_fossil_infrastructure(facilities, projects, permits, fp, pp)


def test_links_without_dangling_ends(tables):
    assert sorted(tuple(r) for r in tables["facility_project_association"].collect()) == [(1, 10), (2, 10), (2, 13)]
    assert sorted(tuple(r) for r in tables["project_permit_association"].collect()) == [(10, 100), (10, 101)]
    assert {r.table_name: r.dropped_links for r in tables["checks"].collect()} == {
        "facility_project_association": 2, "project_permit_association": 1}
    fac = {r.facility_id: (r.county_id_fips, r.state_id_fips) for r in tables["facilities"].collect()}
    assert fac == {1: ("01001", "01"), 2: ("01003", "01")}


def test_proposed_projects(tables):
    rows = {r.project_id: r for r in infra.build_proposed_infrastructure(tables).collect()}
    # operating (after trimming) and null statuses are not proposed
    assert set(rows) == {10, 13}
    p = rows[10]
    assert p.co2e_tonnes_per_year == pytest.approx(1000 * 0.907185 * 0.85)
    assert p.nox_tonnes_per_year == pytest.approx(10 * 0.907185 * 0.85)
    assert (p.facility_id, p.facility_name, p.county_id_fips) == (2, "Plant B", "01003")
    assert p.raw_street_address == "Elmtown"
    assert (p.air_construction_id, p.permit_description) == (101, "second permit")
    assert rows[13].co2e_tonnes_per_year is None and rows[13].air_construction_id is None
