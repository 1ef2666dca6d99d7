"""Column functions on small rows built here, odd rows included."""

import datetime as dt
import hashlib
import struct

import pytest
import yaml
from pyspark.sql import functions as F

from gridledger.functions import dates, rules, text, vocab
from gridledger.operators.reshape import breakdown_items


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


DATE_CASES = {
    "2020-01-05": dt.datetime(2020, 1, 5),
    " 2020-01-05 00:00:00\t": dt.datetime(2020, 1, 5),
    "3/4/2021": dt.datetime(2021, 3, 4),
    "2/30/2020": None,
    "01Jan2020": dt.datetime(2020, 1, 1),
    "28sep2015": dt.datetime(2015, 9, 28),
    "Apr-24": dt.datetime(2024, 4, 1),
    "Jul-69": dt.datetime(1969, 7, 1),
    "Jul-68": dt.datetime(2068, 7, 1),
    "7/16": dt.datetime(2016, 7, 1),
    "2022": dt.datetime(2022, 7, 1),
    "45059": dt.datetime(2023, 5, 13),
    "0": dt.datetime(1899, 12, 30),
    "TBD": None,
    "unknown": None,
    "": None,
    "2020-13-45": None,
    None: None,
}


@pytest.mark.parametrize("as_name", [False, True])
def test_parse_date_text(spark, as_name):
    df = one_col(spark, list(DATE_CASES))
    col = dates.parse_date_text("x" if as_name else F.col("x"))
    got = {r.x: r.d for r in df.select("x", col.alias("d")).collect()}
    assert got == DATE_CASES


def test_placeholder_years_are_null(spark):
    df = one_col(spark, ["0", "2020-01-01"])
    got = [r.d for r in df.select(dates.null_placeholder_years(dates.parse_date_text("x")).alias("d"))
           .orderBy("x").collect()]
    assert got == [None, dt.datetime(2020, 1, 1)]


def test_poi_token_key(spark):
    df = one_col(spark, ["Oak-Elm 138kV Substation", "elm oak 138 KV", "Oak at Elm", "TBD", "station", None, "  "])
    got = [r.k for r in df.select(text.poi_token_key(F.col("x")).alias("k")).collect()]
    assert got == ["138 elm oak", "138 elm oak", "oakelm", None, "station", None, None]


def test_year_mentions(spark):
    df = one_col(spark, ["2015, amended 2021", "ft.2015", "12019 and 1989", "none here", None])
    got = [tuple(r.y) if r.y is not None else None
           for r in df.select(text.year_mentions(F.col("x")).alias("y")).collect()]
    assert got[0] == (2015, 2021, 2)
    assert got[1] == (2015, None, 1)
    assert got[2] == (2019, None, 1)
    assert got[3] == (None, None, 0)


def test_stable_id_matches_python_md5(spark):
    parts = ("Alpha", " Phase 1 ", "Solar", 100.0, "TX", "Pecos")
    df = spark.createDataFrame([parts], "a string, b string, c string, d double, e string, f string")
    got = df.select(text.stable_id(F.col("a"), F.col("b"), F.col("c"), text.format_fixed(F.col("d")),
                                   F.col("e"), F.col("f")).alias("id")).first().id
    expected = struct.unpack("<q", hashlib.md5(b"alpha phase 1 solar 100.000 tx pecos").digest()[:8])[0]
    assert got == expected == -2304703953278727960


def test_first_of_multivalue(spark):
    df = one_col(spark, ["TX, OK", "A; B", " X ", "", None, ";B"])
    got = [r.f for r in df.select(text.first_of_multivalue(F.col("x")).alias("f")).collect()]
    assert got == ["TX", "A", "X", None, None, None]


def test_snake_case():
    assert text.snake_case("ProjectName") == "project_name"
    assert text.snake_case("MW_Total_Capacity") == "mw_total_capacity"
    assert text.snake_case("EIAPlantCode") == "eia_plant_code"
    assert text.snake_case("Phase Type/Kind") == "phase_type_kind"


def test_status_rank_and_readiness_vocabulary(spark):
    df = one_col(spark, ["IA Pending", "Operational", "Cluster Study", None])
    got = [r.r for r in df.select(vocab.status_rank(F.col("x")).alias("r")).collect()]
    assert got == [5, 13, -1, -1]


def test_map_vocabulary_modes(spark):
    df = one_col(spark, ["Solar", "Battery + Solar", "Solar + Wind", "Wave", None])
    null_mode = [r.v for r in df.select(vocab.map_vocabulary(F.col("x")).alias("v")).collect()]
    assert null_mode == ["Solar", "Solar", "Onshore Wind", None, "Unknown"]
    pass_mode = [r.v for r in df.select(vocab.map_vocabulary(F.col("x"), on_unknown="pass").alias("v")).collect()]
    assert pass_mode[3] == "Wave"
    with pytest.raises(Exception):
        df.select(vocab.map_vocabulary(F.col("x"), on_unknown="raise").alias("v")).collect()


def test_canonical_market_and_status(spark):
    df = one_col(spark, ["pjm ", " ISONE", "West", "other"])
    got = [r.m for r in df.select(vocab.canonical_market(F.col("x")).alias("m")).collect()]
    assert got == ["PJM", "ISONE", "West", "other"]
    df = one_col(spark, [" Active\t", None, "WITHDRAWN"])
    got = [r.s for r in df.select(vocab.clean_queue_status(F.col("x")).alias("s")).collect()]
    assert got == ["active", "withdrawn", "withdrawn"]


BREAKDOWNS = [
    "- canonical_gen_type: Solar\n  mw: 100\n- canonical_gen_type: Battery Storage\n  mwh: 250\n",
    "- canonical_gen_type: Gas\n  mw: 48.3\n- canonical_gen_type: Gas\n  mw: 60\n",
    "- canonical_gen_type: Natural Gas\n    mw: 54.9",
    "- canonical_gen_type: Battery Storage\n  mwh: 400",
    "- canonical_gen_type: Solar\n  mw: 5\n- canonical_gen_type: Solar\n  mw: 5",
]


def _yaml_items(text_value):
    try:
        parsed = yaml.safe_load(text_value)
    except yaml.YAMLError:
        return []
    return [(d["canonical_gen_type"], "mw" if "mw" in d else "mwh", float(d.get("mw", d.get("mwh"))))
            for d in parsed]


def test_breakdown_items_match_yaml(spark):
    df = one_col(spark, BREAKDOWNS + [None])
    got = df.select("x", breakdown_items(F.col("x")).alias("items")).collect()
    for row in got:
        if row.x is None:
            assert row["items"] is None
            continue
        mine = [(i.resource, i.unit, i.value) for i in row["items"]]
        assert mine == _yaml_items(row.x)


def test_worst_case_and_linear_setback(spark):
    df = spark.createDataFrame([("45/50", "dBA"), ("100-300", "Meters"), ("1,000", "Feet"), ("n/a", "Feet"),
                                (None, "Feet"), ("2 + 10", "Feet"), ("2 + 10", "meters")], "v string, u string")
    got = df.select(rules.worst_case_value(F.col("v"), F.col("u")).alias("w"),
                    rules.linear_setback(F.col("v"), F.col("u")).alias("l")).collect()
    assert [r.w for r in got] == [45.0, 300.0, 1000.0, None, None, None, None]
    assert got[5].l == pytest.approx(305.048)
    assert got[6].l == pytest.approx(312.0)


def test_sound_limit_distance(spark):
    df = spark.createDataFrame([(35.0, 106.0), (40.0, 106.0), (50.0, 106.0), (50.0, 100.0), (200.0, 106.0)],
                               "lim double, src double")
    got = [r.m for r in df.select(rules.sound_distance(F.col("lim"), F.col("src")).alias("m")).collect()]
    assert got[0] == pytest.approx(861.87, abs=0.01)
    assert got[1] == pytest.approx(572.51, abs=0.01)
    assert got[2] == pytest.approx(221.57, abs=0.01)
    assert got[3] == pytest.approx(117.88, abs=0.01)
    assert got[4] is None


def test_ban_flags(spark):
    rows = [("wind", "Property Line", "Feet", 6000.0, 1828.8), ("wind", "Water", "Feet", 6000.0, 1828.8),
            ("solar", "Roads", "Feet", 800.0, 243.84), ("solar", "Highways", "Feet", 800.0, 243.84),
            ("wind", "Sound", "dBA", 35.0, 861.9), ("wind", "Height", "Meters", 120.0, 120.0),
            ("Wind ", "Banned", "Boolean", None, None), ("wind", "Roads", "Feet", None, None)]
    df = spark.createDataFrame(rows, "e string, t string, u string, v double, m double")
    got = [(r.f.is_ban, r.f.is_de_facto_ban) for r in df.select(
        rules.ban_flags(F.col("e"), F.col("t"), F.col("u"), F.col("v"), F.col("m")).alias("f")).collect()]
    assert got == [(True, True), (False, False), (True, True), (False, False), (True, True), (True, True),
                   (True, False), (False, False)]
