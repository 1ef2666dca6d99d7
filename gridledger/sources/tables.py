"""Declared schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps codes as text, keeps
zone-less times zone-less, and lets the Parquet scan prune columns and push
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "place_gazetteer": _schema(
        ("state_id_fips", S), ("state_name", S), ("state_abbrev", S), ("place_name", S),
        ("place_type", S), ("county_name", S), ("county_id_fips", S)),
    "county_shapes": _schema(
        ("county_id_fips", S), ("state_id_fips", S), ("county_name", S), ("county_name_long", S),
        ("functional_status", S), ("land_area_m2", D), ("water_area_m2", D),
        ("centroid_latitude", D), ("centroid_longitude", D), ("raw_tribal_land_frac", D),
        ("ring_lon", T.ArrayType(D)), ("ring_lat", T.ArrayType(D))),
    "permit_pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "queue_raw": _schema(
        ("project_id", S), ("power_market", S), ("utility", S), ("point_of_interconnection", S),
        ("queue_status", S), ("interconnection_status_fyi", S), ("queue_date", S),
        ("proposed_completion_date", S), ("actual_completion_date", S), ("withdrawn_date", S),
        ("canonical_generation_types", S), ("capacity_by_generation_type_breakdown", S),
        ("capacity_mw", D), ("raw_state_name", S), ("raw_county_name", S), ("developer", S),
        ("ingested_at", TS)),
    "generator_changelog": _schema(
        ("plant_id_eia", L), ("generator_id", S), ("report_date", TS), ("valid_until_date", TS),
        ("plant_name_eia", S), ("operational_status_code", S), ("capacity_mw", D), ("state", S),
        ("county", S), ("county_id_fips", S), ("balancing_authority_code_eia", S),
        ("iso_rto_code", S), ("energy_source_code_1", S), ("prime_mover_code", S),
        ("fuel_type_code_pudl", S), ("technology_description", S),
        ("current_planned_generator_operating_date", TS), ("generator_retirement_date", TS),
        ("latitude", D), ("longitude", D)),
    "fuel_monthly": _schema(
        ("plant_id_eia", L), ("report_date", TS), ("fuel_type_code_pudl", S),
        ("energy_source_code", S), ("prime_mover_code", S), ("net_generation_mwh", D),
        ("fuel_consumed_mmbtu", D)),
    "project_snapshots": _schema(
        ("source_file", S), ("ProjectName", S), ("PhaseName", S), ("PhaseType", S), ("Status", S),
        ("MW_Total_Capacity", D), ("MW_Decommissioned", D), ("States", S), ("Counties", S),
        ("Latitude", D), ("Longitude", D), ("EIAPlantCode", S), ("Owner", S)),
    "ordinance_paragraphs": _schema(("doc_id", L), ("pos", L), ("style", S), ("text", S)),
    "siting_rules": _schema(
        ("energy_type", S), ("raw_state_name", S), ("raw_county_name", S), ("raw_township", S),
        ("raw_ordinance_type", S), ("raw_units", S), ("raw_value", S), ("raw_comment", S),
        ("year_enacted", L)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema, or with the stored one if none is declared."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
