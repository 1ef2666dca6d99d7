"""Generic readers, column functions and DataFrame operators on small rows
and files built here, checked against hand-computed values."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridledger.functions import records, text, vocab
from gridledger.operators import cleaning, relational, reshape
from gridledger.sources import files


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="gridledger-files-")


def test_scan_csv_keeps_codes_as_text(spark, scratch):
    path = os.path.join(scratch, "counties.tsv")
    with open(path, "w") as fh:
        fh.write("county_id_fips\tname\tmw\n01001\tOak\t1.5\n02013\tElm\tn/a\n\tAsh\t2\n")
    df = files.scan_csv(spark, path, "county_id_fips string, name string, mw double", sep="\t")
    got = sorted(((r.county_id_fips or ""), r.name, r.mw) for r in df.collect())
    assert got == [("", "Ash", 2.0), ("01001", "Oak", 1.5), ("02013", "Elm", None)]
    assert files.scan_csv(spark, path, "county_id_fips string, name string, mw double", sep="\t",
                          columns=["name"]).columns == ["name"]


def test_scan_json_records_lifts_fields(spark, scratch):
    path = os.path.join(scratch, "records.json")
    with open(path, "w") as fh:
        json.dump([{"id": "rec1", "fields": {"county": "Oak", "status": "ban"}},
                   {"id": "rec2", "fields": {"county": "Elm"}}], fh)
    df = files.scan_json_records(spark, path, "county string, status string")
    assert sorted(tuple(r) for r in df.collect()) == [("rec1", "Oak", "ban"), ("rec2", "Elm", None)]


def test_query_tables_binds_parameters(spark):
    t = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("c", None)], "k string, mw double")
    out = files.query_tables(spark, "SELECT k FROM {t} WHERE mw > :floor ORDER BY k", {"t": t}, {"floor": 2.0})
    assert [r.k for r in out.collect()] == ["b"]


def test_normalize_code_pads_and_never_truncates(spark):
    df = spark.createDataFrame([("1001",), (" 6037 ",), ("1001.0",), ("123456",), ("12a",), (None,)], "c string")
    out = df.select(text.normalize_code(F.col("c"), 5).alias("code"))
    codes = [r.code for r in out.collect()]
    assert codes == ["01001", "06037", "01001", None, None, None]
    parents = [r.p for r in out.select(text.parent_code(F.col("code"), 2).alias("p")).collect()]
    assert parents == ["01", "06", "01", None, None, None]


def test_keyword_flags(spark):
    df = spark.createDataFrame([("Solar + BESS storage",), ("gas with CCS",), (None,)], "t string")
    flags = text.keyword_flags(F.col("t"), {"has_storage": r"storage|bess", "has_ccs": r"\bccs\b"})
    got = [tuple(r) for r in df.select(*flags).collect()]
    assert got == [(True, False), (False, True), (None, None)]


def test_classify_milestones(spark):
    rows = [("active", True, None, False), ("active", None, None, True), ("active", None, None, None),
            ("withdrawn", True, True, True), ("active", False, True, None)]
    df = spark.createDataFrame(rows, "s string, impact boolean, facility boolean, agreement boolean")
    actionable, certain = vocab.classify_milestones(F.col("s"), F.col("impact"), F.col("facility"), F.col("agreement"))
    got = [tuple(r) for r in df.select(actionable.alias("a"), certain.alias("c")).collect()]
    assert got == [(True, False), (False, True), (False, False), (None, None), (True, False)]


def test_flatten_record_column(spark):
    rows = [(1, "{'name': 'Pipeline A', 'capacity': 2.5, 'operator': None, 'active': True}"),
            (2, "{'name': \"O'Neil Terminal\", 'capacity': None}"),
            (3, "not a record"), (4, None)]
    df = spark.createDataFrame(rows, "id long, raw string")
    out = records.flatten_record_column(df, "raw", "name string, capacity double, operator string, active boolean",
                                        prefix="facility_")
    got = {r.id: (r.facility_name, r.facility_capacity, r.facility_operator, r.facility_active) for r in out.collect()}
    assert got[1] == ("Pipeline A", 2.5, None, True)
    assert got[3] == (None, None, None, None) and got[4] == (None, None, None, None)
    assert out.columns == ["id", "facility_name", "facility_capacity", "facility_operator", "facility_active"]


def test_flatten_geocode_results(spark):
    # responses made up for the test, in the stored geocoder shape
    def resp(kind, city, county):
        return json.dumps({"results": [{"formatted_address": "x", "accuracy_type": kind,
                                        "address_components": {"city": city, "county": county, "state": "AL"}},
                                       {"accuracy_type": "county", "address_components": {"county": "Other"}}]})
    rows = [(1, resp("place", "Oakville", "Oak County")), (2, resp("county", None, "Elm County")),
            (3, resp("street", "X", "Y")), (4, json.dumps({"results": []})), (5, None)]
    df = spark.createDataFrame(rows, "query_id long, response string")
    got = {r.query_id: (r.geocoded_locality_name, r.geocoded_locality_type, r.geocoded_containing_county)
           for r in records.flatten_geocode_results(df).collect()}
    assert got == {1: ("Oakville", "city", "Oak County"), 2: ("Elm County", "county", "Elm County"),
                   3: (None, None, None), 4: (None, None, None), 5: (None, None, None)}


def test_select_rename(spark):
    df = spark.createDataFrame([("01001", "12", "x")], "fips string, mw string, junk string")
    out = cleaning.select_rename(df, {"fips": "county_id_fips", "mw": ("capacity_mw", "double")})
    assert out.columns == ["county_id_fips", "capacity_mw"] and out.first().capacity_mw == 12.0
    with pytest.raises(KeyError):
        cleaning.select_rename(df, {"missing": None})


def test_rescale_percents(spark):
    df = spark.createDataFrame([(50.0, 0.2, 0.5), (100.0, 0.4, None), (None, 1.0, 0.9)],
                               "pct_a double, pct_b double, pctile double")
    got = [tuple(r) for r in cleaning.rescale_percents(df, ["pct_a", "pct_b"], ["pctile"]).collect()]
    assert got == [(0.5, 0.2, 50.0), (1.0, 0.4, None), (None, 1.0, 90.0)]
    bad = spark.createDataFrame([(-1.0,), (50.0,)], "p double")
    with pytest.raises(Exception):
        cleaning.rescale_percents(bad, ["p"]).collect()


def test_join_checked(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "z"), (None, "w")], "k string, w string")
    out = relational.join_checked(left, right, ["k"], "left", "m:1")
    assert sorted((r.v, r.k, r.w) for r in out.collect()) == [(1, "a", "x"), (2, "a", "x"), (3, "b", "y"),
                                                             (4, None, None)]
    with pytest.raises(relational.CardinalityError):
        relational.join_checked(left, right, ["k"], "inner", "1:1")
    cond = F.lower(left["k"]) == F.lower(right["k"])
    out = relational.join_checked(left, right, cond, "inner", "m:1", [F.lower(left["k"])], [F.lower(right["k"])])
    assert out.count() == 3


def test_replace_slice(spark):
    base = spark.createDataFrame([("PJM", 1), ("West", 2), (None, 3)], "market string, v int")
    other = spark.createDataFrame([("West", 20), ("PJM", 10)], "market string, v int")
    out = relational.replace_slice(base, other, F.col("market") == "West")
    assert sorted((r.market or "", r.v) for r in out.collect()) == [("", 3), ("PJM", 1), ("West", 20)]


def test_unpivot_measures_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "k string, x double, y double")
    got = sorted((r.k, r.variable, r.value) for r in reshape.unpivot_measures(df, ["k"]).collect())
    assert got == [("a", "x", 1.0), ("a", "y", None)]


def test_normalize_entities_latest_wins(spark):
    flat = spark.createDataFrame([
        ("e1", "p1", "Mayor", "2020-01-01", "c1"),
        ("e2", "p1", "Mayor (at large)", "2024-01-01", "c1"),
        ("e2", "p1", "Mayor (at large)", "2024-01-01", "c2"),
        ("e3", None, "Orphan", "2024-01-01", "c3"),
    ], "election_id string, position_id string, position_name string, election_day string, county string")
    out = reshape.normalize_entities(flat, {
        "positions": (["position_id"], ["position_name"]),
        "position_counties": (["position_id", "county"], []),
    }, latest="election_day")
    assert [tuple(r) for r in out["positions"].collect()] == [("p1", "Mayor (at large)")]
    assert sorted(tuple(r) for r in out["position_counties"].collect()) == [("p1", "c1"), ("p1", "c2")]


def test_write_tables_never_overwrites(spark, scratch):
    root = os.path.join(scratch, "run-1")
    a = spark.createDataFrame([(1,)], "id long")
    b = spark.createDataFrame([(1, 2)], "id long, child long")
    paths = files.write_tables({"child": b, "parent": a}, root, order=["parent", "child"])
    assert list(paths) == ["parent", "child"]
    assert spark.read.parquet(paths["child"]).count() == 1
    with pytest.raises(Exception):
        files.write_tables({"parent": a}, root)


def test_union_sources_tags_and_fills(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 3.0)], "id long, b double")
    got = sorted(tuple(r) for r in relational.union_sources({"one": a, "two": b}).collect())
    assert got == [(1, "x", "one", None), (2, None, "two", 3.0)]


def test_top_k_groups(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 10.0), ("c", 10.0), ("d", None), ("e", 1.0)],
                               "g string, mw double")
    got = [tuple(r) for r in relational.top_k_groups(df, ["g"], "mw", 3).collect()]
    assert got == [(1, "a", 10.0), (2, "b", 10.0), (3, "c", 10.0)]


def test_impute_unique_in_group(spark):
    df = spark.createDataFrame([("r1", "BA1", None), ("r2", "BA2", None), ("r3", "BA1", "X"), ("r4", None, None)],
                               "id string, ba string, region string")
    donors = spark.createDataFrame([("BA1", "PJM"), ("BA1", "PJM"), ("BA2", "PJM"), ("BA2", "MISO"), (None, "SPP")],
                                   "ba string, region string")
    got = {r.id: r.region for r in relational.impute_unique_in_group(df, donors, "ba", "region").collect()}
    assert got == {"r1": "PJM", "r2": None, "r3": "X", "r4": None}


def test_period_bounds_and_densify(spark):
    import datetime as dt
    from gridledger.operators import temporal
    d = dt.date
    df = spark.createDataFrame([("p", d(2024, 1, 15), 1.0), ("p", d(2024, 4, 2), 2.0), ("q", d(2024, 2, 1), 3.0),
                                (None, d(2024, 1, 1), 4.0), (None, d(2024, 2, 1), 5.0)], "k string, t date, v double")
    b = df.select(temporal.period_bounds(F.col("t"), "quarter").alias("b")).first().b
    assert (b.year, b.start, b.end) == (2024, d(2024, 1, 1), d(2024, 3, 31))
    got = sorted(((r.k or ""), r.t, r.v) for r in temporal.densify(df, ["k"], "t").collect())
    assert got == [("", d(2024, 1, 1), 4.0), ("", d(2024, 2, 1), 5.0),
                   ("p", d(2024, 1, 1), 1.0), ("p", d(2024, 2, 1), None), ("p", d(2024, 3, 1), None),
                   ("p", d(2024, 4, 1), 2.0), ("q", d(2024, 2, 1), 3.0)]
