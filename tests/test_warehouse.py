"""Stored tables: a failed check leaves the previous version, and a new version replaces it whole."""

import pytest
from pyspark.sql import functions as F

from gridledger.operators.quality import CheckFailed
from gridledger.sources import warehouse
from gridledger.sources.warehouse import Table


def projects(spark, rows):
    return spark.createDataFrame(rows, "id string, mw double")


def tables(spark, rows, places):
    return {"projects": Table(projects(spark, rows), ["id"], rules={"not_negative": F.col("mw") >= 0}),
            "places": Table(spark.createDataFrame(places, "id string, county string"), references={"id": ("projects", "id")})}


def test_a_second_run_replaces_the_first(spark, tmp_path):
    root = str(tmp_path)
    written, checks = warehouse.store(tables(spark, [("a", 1.0), ("b", None)], [("a", "x"), (None, "y")]), root)
    assert written["projects"].count() == 2
    assert sorted(map(tuple, checks.collect())) == [
        ("places_id_known", "places", 0, True), ("projects_key_not_null", "projects", 0, True),
        ("projects_key_unique", "projects", 0, True), ("projects_not_negative", "projects", 0, True)]
    warehouse.store(tables(spark, [("c", 2.0)], []), root)
    assert warehouse.read_stored(spark, "projects", root).collect() == [("c", 2.0)]
    assert warehouse.read_stored(spark, "places", root).count() == 0


@pytest.mark.parametrize("rows,places,named", [
    ([("a", 1.0), ("a", 2.0)], [], "projects_key_unique (2)"),
    ([("a", 1.0), (None, 2.0)], [], "projects_key_not_null (1)"),
    ([("a", -1.0)], [], "projects_not_negative (1)"),
    ([("a", 1.0)], [("a", "x"), ("lost", "x")], "places_id_known (1)"),
])
def test_a_bad_row_leaves_the_previous_version(spark, tmp_path, rows, places, named):
    root = str(tmp_path)
    warehouse.store(tables(spark, [("old", 1.0)], []), root)
    with pytest.raises(CheckFailed) as failure:
        warehouse.store(tables(spark, rows, places), root)
    assert named in str(failure.value)
    assert warehouse.read_stored(spark, "projects", root).collect() == [("old", 1.0)]


def test_only_stored_tables_can_be_read(spark, tmp_path):
    warehouse.store({"one": Table(projects(spark, []))}, str(tmp_path))
    with pytest.raises(LookupError):
        warehouse.read_stored(spark, "other", str(tmp_path))
