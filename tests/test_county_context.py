"""County context tables and local elections on small rows built here,
checked against hand-computed values."""

import datetime as dt

import pytest

from gridledger.operators.relational import CardinalityError
from gridledger.plans import elections

GAZ = ("state_id_fips string, state_name string, state_abbrev string, place_name string, place_type string, "
       "county_name string, county_id_fips string")


@pytest.fixture(scope="module")
def gazetteer(spark):
    return spark.createDataFrame([
        ("01", "Alpha", "AL", "Alpha", "state", None, None),
        ("01", "Alpha", "AL", "Oak County", "county", "Oak County", "01001"),
        ("01", "Alpha", "AL", "Elm County", "county", "Elm County", "01003"),
    ], GAZ)


RACES = ("election_id string, election_name string, election_day date, position_id string, position_name string, "
         "race_id string, is_primary boolean, is_runoff boolean, seats long, frequency long, county_id_fips string")


def test_election_entities_and_next_elections(spark):
    d = dt.date
    races = spark.createDataFrame([
        ("e1", "General 2024", d(2024, 11, 5), "p1", "Oak County Commission", "r1", False, False, 2, 4, "1001"),
        ("e2", "Primary 2026", d(2026, 5, 5), "p1", "Oak County Commission District 1", "r2", True, False, 2, 4,
         "1001"),
        ("e3", "General 2026", d(2026, 11, 3), "p1", "Oak County Commission District 1", "r3", False, False, 2, 4,
         "1001"),
        ("e3", "General 2026", d(2026, 11, 3), "p2", "Oak County Board of Supervisors", "r4", False, False, 1, 2,
         "1001"),
        ("e3", "General 2026", d(2026, 11, 3), "p3", "School Board", "r5", False, False, 3, 4, "1001"),
        ("e4", "Runoff 2026", d(2026, 12, 1), "p4", "Elm County Commission", "r6", False, True, 1, 4, "01003"),
        ("e4", "Runoff 2026", d(2026, 12, 1), "p4", "Elm County Commission", "r6", False, True, 1, 4, "01003"),
    ], RACES)
    ent = elections.build_election_entities(races)
    positions = {r.position_id: r.position_name for r in ent["positions"].collect()}
    assert positions["p1"] == "Oak County Commission District 1"
    assert ent["races"].count() == 6 and ent["elections"].count() == 4
    assert sorted(tuple(r) for r in ent["position_counties"].collect()) == [
        ("p1", "01001"), ("p2", "01001"), ("p3", "01001"), ("p4", "01003")]
    nxt = {r.county_id_fips: r for r in elections.build_next_county_elections(races, "2025-01-01").collect()}
    oak = nxt["01001"]
    assert (oak.next_general_election_day, oak.next_general_seats, oak.next_general_n_races,
            oak.next_general_frequency) == (d(2026, 11, 3), 3, 2, 2)
    assert oak.next_primary_election_day == d(2026, 5, 5) and oak.next_runoff_election_day is None
    elm = nxt["01003"]
    assert elm.next_runoff_seats == 1 and elm.next_runoff_n_races == 1 and elm.next_general_election_day is None
