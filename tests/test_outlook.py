"""Exact quantiles, nearest sites, outcomes of projects and generators, and county views.
All rows are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from gridledger.operators.quantiles import exact_quantiles
from gridledger.plans import outlook, regional_queues


def test_exact_quantiles_of_large_null_and_tied_groups(spark):
    rng = random.Random(4)
    rows = [(k, v) for k, n in (("hot", 3000), (None, 101), ("one", 1), ("ties", 40))
            for v in ([5.0] * n if k == "ties" else [rng.choice([rng.uniform(-9, 9), 1.0]) for _ in range(n)])]
    df = spark.createDataFrame(rows + [("hot", None), ("empty", None)], "k string, v double").repartition(7)
    got = {r.k: (r.low, r.mid, r.top) for r in exact_quantiles(df, ["k"], "v", {"low": 0.1, "mid": 0.5, "top": 1}).collect()}
    assert got.keys() == {"hot", None, "one", "ties"}
    for k, found in got.items():
        assert found == pytest.approx(np.quantile([v for name, v in rows if name == k], [0.1, 0.5, 1]))
    assert exact_quantiles(df, [], "v", {"q": 0.37}).first().q == pytest.approx(np.quantile([v for _, v in rows], 0.37))
    assert exact_quantiles(df.limit(0), [], "v", {"q": 0.5}).first().q is None


def day(text):
    return text and dt.datetime.fromisoformat(text)


def test_regional_outlook(spark):
    rows = [("MISO", '{"applicationStatus": " done ", "summerNetMW": "10", "fuelType": "Solar", "studyPhase": "gia"}'),
            ("MISO", '{"applicationStatus": "Withdrawn", "summerNetMW": "10", "fuelType": "Solar", "studyPhase": "GIA"}'),
            ("ERCOT", '{"Status": "Active", "Capacity (MW)": "4", "Technology": "Solar", "GIM Study Phase": "SS Completed, FIS Started, IA"}'),
            ("ERCOT", '{"Status": "Active", "Capacity (MW)": null, "Technology": "Solar", "GIM Study Phase": "SS Completed, FIS Started, No IA"}'),
            ("PJM", '{"Status": "Confirmed", "MFO": "3", "Fuel": "Solar", "Facilities Study Status": "Document Posted"}'),
            ("PJM", '{"Status": "Active", "MFO": "7", "Fuel": "Solar", "Facilities Study Status": "Document Posted", '
                    '"Interconnection Agreement Status": "Document Posted"}'),
            ("SPP", '{"Lifecycle": "Active", "Capacity": "1", "Generation Type": null, "Status (Original)": "IA FULLY EXECUTED/ON SUSPENSION"}'),
            ("geocoder", "{}"), ("PJM", None)]
    got = regional_queues.build_outlook(spark.createDataFrame(rows, "source string, answer string")).collect()
    assert {tuple(r) for r in got} == {("MISO", "clean", 1, 10.0, 0, 0.0, 1, 10.0), ("ERCOT", "clean", 2, 4.0, 1, 0.0, 1, 4.0),
                                       ("PJM", "clean", 2, 10.0, 1, 3.0, 1, 7.0), ("SPP", "other", 1, 1.0, 0, 0.0, 0, 0.0)}


def test_capacity_behind_ordinances(spark):
    clean = spark.createDataFrame([("01001", 4.0, None, 0.0), ("01003", 6.0, None, None), ("01005", 10.0, None, None), ("01007", 20.0, 1.0, None)],
                                  "county_id_fips string, solar_mw double, onshore_wind_mw double, battery_storage_mw double")
    manual = spark.createDataFrame([("01001", True), ("01003", False), ("01005", None)],
                                   "county_id_fips string, ordinance_via_self_maintained boolean")
    listed = spark.createDataFrame([("01003",), ("01005",)], "county_id_fips string")
    bans = spark.createDataFrame([("01005", False, True), ("01007", False, None)], "county_id_fips string, has_solar_ban boolean, has_wind_ban boolean")
    got = outlook.build_capacity_behind_ordinances(clean, manual, listed, bans).collect()
    assert {tuple(r) for r in got} == {("01", "Solar", 40.0, 14.0, 0.35), ("01", "Onshore Wind", 1.0, 0.0, 0.0),
                                       ("01", "Battery Storage", 0.0, 0.0, None)}


def test_withdrawals_after_ordinances(spark):
    balance = spark.createDataFrame([("01001", "clean", 2010, 0.0, 10.0, 2.0), ("01001", "clean", 2011, 8.0, 2.0, 5.0), ("01001", "clean", 2012, 5.0, 0.0, 0.0),
                                     ("01003", "clean", 2010, 0.0, 1.0, 0.0), ("01005", "clean", 2010, 0.0, 1.0, 0.0)],
                                    "county_id_fips string, resource_class string, year long, opening_mw double, entered_mw double, withdrawn_mw double")
    collapsed = spark.createDataFrame([("01001", 2011), ("01003", 2000), ("01005", None)], "county_id_fips string, earliest_year_mentioned int")
    got = {r.county_id_fips: tuple(r)[3:] for r in outlook.build_withdrawals_after_ordinances(balance, collapsed).collect()}
    assert got == {"01001": (2.0, 0.2, 5.0, pytest.approx(1 / 3)), "01003": (0.0, None, 0.0, 0.0)}


def test_siting_profile(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, "county_id_fips string, " + columns)
    found = outlook.build_siting_profile(
        spark.createDataFrame([("01001",), ("01003",), ("01005",)], "county_id_fips string"),
        table([("01001", 3.0)], "total_mw double"),
        table([("01001", True), ("01001", None), ("01003", False), ("01003", None), ("01005", False)], "energy_community_qualifies boolean"),
        table([("01003", 0.5)], "federal_fraction_unprotected_land double"), table([("01003", False)], "ordinance_via_self_maintained boolean"),
        table([("01005", 9.0)], "offshore_wind_capacity_mw_via_ports double"),
        table([("01001", True, 30), ("01001", None, 10), ("01001", True, None), ("01003", True, 0)], "is_disadvantaged boolean, total_population long"))
    assert {tuple(r) for r in found.collect()} == {("01001", 3.0, True, None, None, None, 0.75), ("01003", None, None, 0.5, False, None, None),
                                                   ("01005", None, False, None, None, 9.0, None)}
