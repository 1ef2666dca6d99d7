"""Offshore wind projects: warehouse tables, a queue-layout view and the
exposure of port counties.

Raw inputs are two tables: projects (``project_id, name, developer,
capacity_mw, construction_status, proposed_completion_year,
cable_landing_ids, port_ids, staging_ids``; the id lists are delimited
text) and locations (``location_id, raw_city, raw_county, raw_state,
why_of_interest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions import vocab
from gridledger.functions.text import trim_all
from gridledger.operators import places, quality, relational, reshape
from gridledger.plans import queue
from gridledger.plans.release import store_tables
from gridledger.sources.tables import read_table

#: Queue status of each construction status; a missing status counts as
#: ``TBD``. Offshore keeps ``completed`` where queues say ``operational``.
QUEUE_STATUS_BY_CONSTRUCTION = {
    "Online": "completed",
    "Suspended": "withdrawn",
    "Not started": "active",
    "Construction underway": "active",
    "Site assessment underway": "active",
    "TBD": "active",
}
#: Construction statuses that make a project actionable or nearly certain
#: (flags are set on every project, not only active ones).
ACTIONABLE_CONSTRUCTION = ["Site assessment underway", "Not started"]
NEARLY_CERTAIN_CONSTRUCTION = ["Construction underway"]

LINK_COLUMNS = {"cable_landing_ids": "offshore_wind_cable_landing_association",
                "port_ids": "offshore_wind_port_association",
                "staging_ids": "offshore_wind_staging_association"}

#: Link table of each way in which a project uses a location.
LINK_ROLES = {"cable": "offshore_wind_cable_landing_association",
              "port": "offshore_wind_port_association",
              "staging": "offshore_wind_staging_association"}

OFFSHORE_RESOURCE = "Offshore Wind"


def build_offshore_wind(projects: DataFrame, locations: DataFrame, gazetteer: DataFrame,
                        link_rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """Projects, resolved locations and the three link tables.

    An unmapped construction status fails the job. Locations resolve by
    county name, and by city where the county gives no county code. Link
    rows come from ``link_rows`` (``project_id, location_id, role``) if given,
    else from the delimited id lists (null lists give no links);
    ``checks`` counts links to unknown locations.
    """
    status = F.coalesce(trim_all(F.col("construction_status")), F.lit("TBD"))
    mapped = vocab.lookup(status, QUEUE_STATUS_BY_CONSTRUCTION)
    queue_status = F.when(mapped.isNotNull(), mapped).otherwise(
        F.raise_error(F.concat(F.lit("unmapped construction status: "), status)).cast("string"))
    projects_out = projects.select(
        "project_id", "name", "developer", F.col("capacity_mw").cast("double").alias("capacity_mw"),
        status.alias("construction_status"), queue_status.alias("queue_status"),
        F.col("proposed_completion_year").cast("int").alias("proposed_completion_year"),
        status.isin(*ACTIONABLE_CONSTRUCTION).alias("is_actionable"),
        status.isin(*NEARLY_CERTAIN_CONSTRUCTION).alias("is_nearly_certain"))
    locs = locations.select("location_id", trim_all(F.col("raw_state")).alias("raw_state_name"),
                            trim_all(F.col("raw_county")).alias("raw_county_name"),
                            trim_all(F.col("raw_city")).alias("raw_city_name"), "why_of_interest")
    by_county = places.attach_resolved(locs, gazetteer)
    by_city = places.attach_resolved(locs.select("location_id", "raw_state_name",
                                                 F.col("raw_city_name").alias("raw_county_name")), gazetteer)
    c = by_city.select("location_id", *[F.col(k).alias(f"_city_{k}") for k in places.RESOLVED_COLUMNS])
    j = by_county.join(c, "location_id", "left")
    use_city = F.col("county_id_fips").isNull() & F.col("_city_county_id_fips").isNotNull()
    locations_out = j.select(
        "location_id", "raw_state_name", "raw_county_name", "raw_city_name", "why_of_interest",
        *[F.when(use_city, F.col(f"_city_{k}")).otherwise(F.col(k)).alias(k) for k in places.RESOLVED_COLUMNS])
    links = {}
    for role, table in LINK_ROLES.items() if link_rows is not None else ():
        links[table] = link_rows.where(F.col("role") == role).select("project_id", "location_id").distinct()
    for col, table in LINK_COLUMNS.items() if link_rows is None else ():
        exploded = reshape.explode_links(projects, "project_id", col, "location_id", r"[,;]")
        links[table] = exploded.select("project_id", F.col("location_id").try_cast("long").alias("location_id"))
    known = locations_out.select(F.col("location_id").cast("long").alias("location_id"))
    checks = None
    for table, df in links.items():
        row = (quality.orphans(df, known, ["location_id"]).agg(F.count(F.lit(1)).alias("violations"))
               .select(F.lit(table).alias("table_name"), "violations"))
        checks = row if checks is None else checks.unionByName(row)
    return {"offshore_wind_projects": projects_out, "offshore_wind_locations": locations_out, **links,
            "checks": checks}


def build_offshore_as_queue(tables: dict[str, DataFrame], gazetteer: DataFrame) -> DataFrame:
    """Offshore projects in the queue long layout: one row per project and
    cable landing county, the project's capacity shared equally among its
    landings, resource ``Offshore Wind``, zero CO2 and the proposed year's
    1 January as proposed completion date. A project without a landing has one
    row with share 1 and no county."""
    landings = (tables["offshore_wind_cable_landing_association"]
                .join(tables["offshore_wind_locations"].select(F.col("location_id").cast("long").alias("location_id"),
                                                               "state_id_fips", "county_id_fips"),
                      "location_id", "inner"))
    shared = relational.allocate_equal_shares(landings, "project_id")
    states, counties = queue._place_names(gazetteer)
    n = gazetteer.count()
    rows = (tables["offshore_wind_projects"].join(shared, "project_id", "left")
            .withColumn("share", F.coalesce("share", F.lit(1.0))))
    return (rows.join(relational.broadcast_if_small(states, n), "state_id_fips", "left")
            .join(relational.broadcast_if_small(counties, n), "county_id_fips", "left")
            .select("project_id", F.lit(OFFSHORE_RESOURCE).alias("resource"), "capacity_mw", "share",
                    "state_id_fips", "county_id_fips", "state_name", "county_name", "queue_status",
                    "is_actionable", "is_nearly_certain",
                    F.make_date(F.col("proposed_completion_year"), F.lit(1), F.lit(1)).alias("proposed_completion_date"),
                    F.lit(0.0).alias("co2e_tonnes_per_year")))


def build_offshore_county_exposure(tables: dict[str, DataFrame]) -> DataFrame:
    """Per county with an offshore location: the full capacity of every
    project using a port there (a project counts in full at each of its port
    counties, since losing any port could stall it) and the county's
    distinct interest types, sorted and comma-joined."""
    locs = tables["offshore_wind_locations"].select(F.col("location_id").cast("long").alias("location_id"),
                                                    "county_id_fips", "why_of_interest")
    ports = (tables["offshore_wind_port_association"].join(locs, "location_id", "inner")
             .join(tables["offshore_wind_projects"].select("project_id", "capacity_mw"), "project_id", "inner")
             .groupBy("county_id_fips").agg(F.sum("capacity_mw").alias("offshore_wind_capacity_mw_via_ports")))
    interest = locs.groupBy("county_id_fips").agg(
        F.when(F.size(F.collect_set("why_of_interest")) > 0,
               F.array_join(F.sort_array(F.collect_set("why_of_interest")), ",")).alias("offshore_wind_interest_type"))
    return (interest.join(ports, "county_id_fips", "left").where(F.col("county_id_fips").isNotNull())
            .select("county_id_fips", "offshore_wind_capacity_mw_via_ports", "offshore_wind_interest_type"))


def load_offshore_wind(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The offshore tables from the raw records under ``root``."""
    raw = read_table(spark, root, "offshore_wind")
    projects = raw.where("kind = 'project'").select(
        F.col("record_id").alias("project_id"), "name", "developer", "capacity_mw", "proposed_completion_year",
        "construction_status")
    locations = raw.where("kind = 'location'").select(
        F.col("record_id").alias("location_id"), "raw_city", "raw_county", F.col("raw_state_abbrev").alias("raw_state"),
        "why_of_interest")
    links = raw.where("kind = 'link'").select("project_id", "location_id", "role")
    return build_offshore_wind(projects, locations, read_table(spark, root, "place_gazetteer"), links)


def offshore_wind_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the offshore projects, locations and link tables; returns the rows of each."""
    return store_tables(spark, load_offshore_wind(spark, root))


def offshore_as_queue(spark: SparkSession, root: str) -> DataFrame:
    """Offshore projects in the queue layout, shared among their cable landings."""
    return build_offshore_as_queue(load_offshore_wind(spark, root), read_table(spark, root, "place_gazetteer"))


def offshore_county_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Offshore megawatts at every port county, with each county's interest types."""
    return build_offshore_county_exposure(load_offshore_wind(spark, root))
