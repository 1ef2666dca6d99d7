"""Census geography: county and state dimensions, and polygon relations
between counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions import records
from gridledger.operators import geometry
from gridledger.sources import warehouse
from gridledger.sources.tables import read_table

M2_PER_KM2 = 1e6


def build_county_dimension(shapes: DataFrame) -> DataFrame:
    """Counties with areas in km2 and the tribal-land fraction capped at 1
    (null kept)."""
    raw = F.col("raw_tribal_land_frac")
    return shapes.select(
        "county_id_fips", "state_id_fips", "county_name", "county_name_long", "functional_status",
        (F.col("land_area_m2") / M2_PER_KM2).alias("land_area_km2"),
        (F.col("water_area_m2") / M2_PER_KM2).alias("water_area_km2"),
        "centroid_latitude", "centroid_longitude", "raw_tribal_land_frac",
        F.when(raw.isNull(), F.lit(None).cast("double")).when(raw > 1, F.lit(1.0)).otherwise(raw)
        .alias("tribal_land_frac"))


def build_state_dimension(gazetteer: DataFrame) -> DataFrame:
    """One row per state code under its shortest name (then alphabetical)."""
    names = (gazetteer.select("state_id_fips", "state_abbrev", F.col("state_name").alias("n"))
             .unionByName(gazetteer.where(F.col("place_type") == "state")
                          .select("state_id_fips", "state_abbrev", F.col("place_name").alias("n"))))
    best = names.groupBy("state_id_fips").agg(
        F.min(F.struct(F.length("n").alias("len"), F.col("n").alias("name"))).alias("b"),
        F.min("state_abbrev").alias("state_abbrev"))
    return best.select("state_id_fips", F.col("b.name").alias("state_name"), "state_abbrev")


def census_dimensions_load(spark: SparkSession, root: str) -> DataFrame:
    """Write and check the state and county dimensions; returns the counties."""
    return warehouse.store(dimension_tables(read_table(spark, root, "county_shapes"),
                                            read_table(spark, root, "place_gazetteer")))[0]["counties"]


def dimension_tables(shapes: DataFrame, gazetteer: DataFrame) -> dict[str, warehouse.Table]:
    """State and county dimensions, with what must hold for them."""
    return {"states": warehouse.Table(build_state_dimension(gazetteer), ["state_id_fips"]),
            "counties": warehouse.Table(build_county_dimension(shapes), ["county_id_fips"])}


def state_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """State dimension table: one row per state code."""
    return build_state_dimension(read_table(spark, root, "place_gazetteer"))


def geocoded_localities(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and county of each locality that the stored geocoder answers name."""
    answers = read_table(spark, root, "source_answers").where("source = 'geocoder'")
    return records.flatten_geocode_results(answers.select(
        "answer_id", "request", F.get_json_object("answer", "$.response").alias("response")))


def polygon_join(spark: SparkSession, root: str, shrink: float | None = None) -> DataFrame:
    """Pairs of counties whose polygons intersect, with the relation:
    ``touches`` (boundaries only), ``overlaps``, ``contains`` or ``within``.

    With ``shrink`` (such as 0.98) each polygon is scaled about its centroid
    first, so pairs that only share a border drop out.
    """
    shapes = read_table(spark, root, "county_shapes").select("county_id_fips", "ring_lon", "ring_lat")
    return geometry.polygon_relations(shapes, "county_id_fips", shrink)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the county
# dimension job returns; the tests compare the job with it.

CENSUS_DIMENSIONS_SQL = """
SELECT county_id_fips, state_id_fips, county_name, county_name_long, functional_status,
       land_area_m2 / 1e6 AS land_area_km2, water_area_m2 / 1e6 AS water_area_km2,
       centroid_latitude, centroid_longitude, raw_tribal_land_frac,
       CASE WHEN raw_tribal_land_frac IS NULL THEN NULL WHEN raw_tribal_land_frac > 1 THEN 1.0
            ELSE raw_tribal_land_frac END AS tribal_land_frac
FROM county_shapes
"""
