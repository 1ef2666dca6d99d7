"""Fossil infrastructure: facilities, projects, air-construction permits and
their link tables, and the mart of proposed projects with pollutant tonnes.

Raw inputs: facilities (``facility_id, facility_name, raw_street_address,
raw_city, raw_zip_code, county_id_fips, latitude, longitude, ...``),
projects (``project_id, project_name, operating_status, <pollutant>_tpy
...``), permits (``air_construction_id, description_or_purpose, ...``) and
two link tables (``facility_id, project_id`` and ``project_id,
air_construction_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.text import normalize_code, parent_code, trim_all
from gridledger.operators import places
from gridledger.plans.release import store_tables
from gridledger.sources.tables import read_table

#: Short tons to metric tonnes, and the share of permitted emissions
#: expected in practice (a 15 percent utilization haircut).
SHORT_TON_TO_TONNE = 0.907185
UTILIZATION = 0.85

#: Permitted emissions in short tons per year, and the tonne columns they become.
POLLUTANTS = {
    "greenhouse_gases_co2e_tpy": "co2e_tonnes_per_year",
    "volatile_organic_compounds_voc_tpy": "voc_tonnes_per_year",
    "sulfur_dioxide_so2_tpy": "so2_tonnes_per_year",
    "nitrogen_oxides_nox_tpy": "nox_tonnes_per_year",
    "carbon_monoxide_co_tpy": "co_tonnes_per_year",
    "particulate_matter_pm2_5_tpy": "pm2_5_tonnes_per_year",
}

#: Operating statuses of projects that are no longer proposed.
NOT_PROPOSED_STATUSES = ("Operating", "Under construction", "Canceled")


def build_fossil_infrastructure(facilities: DataFrame, projects: DataFrame, permits: DataFrame,
                                facility_projects: DataFrame, project_permits: DataFrame) -> dict[str, DataFrame]:
    """Warehouse tables without dangling links.

    County codes are zero-padded (a bad code becomes null) and give the
    state code; pollutant columns are read as numbers (text that is not a
    number becomes null). Link rows whose either end is missing are dropped
    and counted in ``checks``.
    """
    fac = facilities.withColumns({
        "county_id_fips": normalize_code(F.col("county_id_fips"), 5),
        "state_id_fips": parent_code(normalize_code(F.col("county_id_fips"), 5), 2),
    })
    proj = projects.withColumns({
        "operating_status": trim_all(F.col("operating_status")),
        **{c: F.col(c).try_cast("double") for c in POLLUTANTS if c in projects.columns},
    })
    fp = facility_projects.select("facility_id", "project_id").distinct()
    pp = project_permits.select("project_id", "air_construction_id").distinct()
    fp_ok = (fp.join(fac.select("facility_id"), "facility_id", "left_semi")
             .join(proj.select("project_id"), "project_id", "left_semi")
             .select("facility_id", "project_id"))
    pp_ok = (pp.join(proj.select("project_id"), "project_id", "left_semi")
             .join(permits.select("air_construction_id"), "air_construction_id", "left_semi")
             .select("project_id", "air_construction_id"))
    checks = (fp.agg(F.count(F.lit(1)).alias("n")).select(F.lit("facility_project_association").alias("table_name"),
                                                           "n")
              .unionByName(pp.agg(F.count(F.lit(1)).alias("n"))
                           .select(F.lit("project_permit_association").alias("table_name"), "n")))
    kept = (fp_ok.agg(F.count(F.lit(1)).alias("k")).select(F.lit("facility_project_association").alias("table_name"),
                                                             "k")
            .unionByName(pp_ok.agg(F.count(F.lit(1)).alias("k"))
                         .select(F.lit("project_permit_association").alias("table_name"), "k")))
    checks = checks.join(kept, "table_name").select("table_name", (F.col("n") - F.col("k")).alias("dropped_links"))
    return {"facilities": fac, "projects": proj, "air_construction_permits": permits,
            "facility_project_association": fp_ok, "project_permit_association": pp_ok, "checks": checks}


def build_proposed_infrastructure(tables: dict[str, DataFrame]) -> DataFrame:
    """Proposed projects (status not operating, under construction or
    canceled; a null status is not proposed) with pollutant tonnes per year,
    one facility (the highest linked id) with its place and address, and
    one permit (the highest linked id) with its description."""
    proj = tables["projects"].where(~F.col("operating_status").isin(*NOT_PROPOSED_STATUSES))
    tonnes = [(F.col(src) * SHORT_TON_TO_TONNE * UTILIZATION).alias(dst)
              for src, dst in POLLUTANTS.items() if src in proj.columns]
    projects = proj.select("project_id", "project_name", "operating_status", *tonnes)
    one_facility = tables["facility_project_association"].groupBy("project_id").agg(
        F.max("facility_id").alias("facility_id"))
    one_permit = tables["project_permit_association"].groupBy("project_id").agg(
        F.max("air_construction_id").alias("air_construction_id"))
    fac = tables["facilities"].select(
        "facility_id", "facility_name", "county_id_fips", "state_id_fips",
        *[c for c in ("latitude", "longitude") if c in tables["facilities"].columns],
        F.concat_ws(", ", "raw_street_address", "raw_city", "raw_zip_code").alias("raw_street_address"))
    permits = tables["air_construction_permits"].select(
        "air_construction_id", F.col("description_or_purpose").alias("permit_description"))
    return (projects.join(one_facility, "project_id", "left").join(fac, "facility_id", "left")
            .join(one_permit, "project_id", "left").join(permits, "air_construction_id", "left"))


def infrastructure_emitters(proposed: DataFrame) -> DataFrame:
    """Annual CO2 per proposed facility, in the shape ``emitters_mart`` takes."""
    return (proposed.where(F.col("facility_id").isNotNull())
            .groupBy("facility_id")
            .agg(F.min("county_id_fips").alias("county_id_fips"),
                 F.min("state_id_fips").alias("state_id_fips"),
                 F.sum("co2e_tonnes_per_year").alias("co2e_tonnes_per_year")))


#: Permitted emissions as the stored records name them.
STORED_POLLUTANTS = {
    "co2e_tpy": "greenhouse_gases_co2e_tpy",
    "voc_tpy": "volatile_organic_compounds_voc_tpy",
    "so2_tpy": "sulfur_dioxide_so2_tpy",
    "nox_tpy": "nitrogen_oxides_nox_tpy",
    "co_tpy": "carbon_monoxide_co_tpy",
    "pm2_5_tpy": "particulate_matter_pm2_5_tpy",
}


def load_fossil_infrastructure(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The infrastructure tables from the raw records under ``root``."""
    raw = read_table(spark, root, "fossil_infrastructure")
    sites = raw.where("kind = 'facility'").select(
        F.col("record_id").alias("facility_id"), "facility_name", trim_all(F.col("raw_state")).alias("raw_state_name"),
        trim_all(F.col("raw_county")).alias("raw_county_name"), "raw_street_address", "raw_city", "raw_zip_code")
    facilities = places.attach_resolved(sites, read_table(spark, root, "place_gazetteer"))
    projects = raw.where("kind = 'project'").select(
        F.col("record_id").alias("project_id"), "project_name", "operating_status", "raw_industry_sector",
        *[F.col(c).alias(name) for c, name in STORED_POLLUTANTS.items()])
    permits = raw.where("kind = 'permit'").select(
        F.col("record_id").alias("air_construction_id"), F.col("permit_description").alias("description_or_purpose"),
        "raw_permit_status", "modified_at")
    return build_fossil_infrastructure(
        facilities, projects, permits, raw.where("kind = 'facility_link'").select("facility_id", "project_id"),
        raw.where("kind = 'permit_link'").select("project_id", "air_construction_id"))


def fossil_infrastructure_load(spark: SparkSession, root: str) -> DataFrame:
    """Write facilities, projects, permits and their sound links; returns the rows of each."""
    return store_tables(spark, load_fossil_infrastructure(spark, root))


def proposed_infrastructure_mart(spark: SparkSession, root: str) -> DataFrame:
    """Proposed projects with pollutant tonnes, one facility and one permit each."""
    return build_proposed_infrastructure(load_fossil_infrastructure(spark, root))
