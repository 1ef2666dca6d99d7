"""County views for siting decisions: queued megawatts against ordinances, land and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.plans import county_context, offshore, ordinances, queue, siting
from gridledger.sources import warehouse
from gridledger.sources.tables import read_table


def build_capacity_behind_ordinances(clean: DataFrame, manual: DataFrame, listed: DataFrame, bans: DataFrame) -> DataFrame:
    """Active megawatts per state and resource, and those in counties with restrictive ordinances.

    ``manual`` is the hand-kept flag per county and decides wherever it is known. Elsewhere an
    ordinance in ``listed`` or a solar or wind ban in ``bans`` restricts all resources of a county.
    """
    banned = bans.where("has_solar_ban or has_wind_ban").select("county_id_fips")
    found = (listed.select("county_id_fips").unionByName(banned).where("county_id_fips is not null").distinct()
             .withColumn("found", F.lit(True)))
    restricted = F.coalesce("ordinance_via_self_maintained", "found", F.lit(False))
    resources = F.explode(F.create_map(*[x for name, mw in queue.MEASURED_RESOURCES.items() for x in (F.lit(name), F.col(mw))]))
    rows = (clean.join(manual, "county_id_fips", "left").join(found, "county_id_fips", "left")
            .select(F.substring("county_id_fips", 1, 2).alias("state_id_fips"), restricted.alias("restricted"),
                    resources.alias("resource", "mw")).where("mw is not null"))
    return (rows.groupBy("state_id_fips", "resource")
            .agg(F.sum("mw").alias("active_mw"), F.sum(F.when(F.col("restricted"), F.col("mw")).otherwise(0.0)).alias("restricted_mw"))
            .withColumn("restricted_fraction", F.try_divide("restricted_mw", "active_mw")))


def capacity_behind_ordinances(spark: SparkSession, root: str) -> DataFrame:
    """How many active megawatts of each state sit in counties with restrictive ordinances."""
    return build_capacity_behind_ordinances(
        queue.county_clean_capacity_mart(spark, root), county_context.manual_ordinances_load(spark, root),
        ordinances.collapse_ordinances(spark, root), siting.county_ban_flags(spark, root))


def build_withdrawals_after_ordinances(balance: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Withdrawal rates per county and resource class, before and from the year of its first ordinance.

    A rate is the withdrawn part of the megawatts that were in the queue or entered it, summed over
    the years. It is null without such megawatts. Counties without a dated ordinance are left out.
    """
    dated = (collapsed.where("earliest_year_mentioned is not null")
             .select("county_id_fips", F.col("earliest_year_mentioned").cast("long").alias("ordinance_year")))
    rows, sums = balance.join(dated, "county_id_fips"), []
    for when, chosen in (("before", F.col("year") < F.col("ordinance_year")), ("after", F.col("year") >= F.col("ordinance_year"))):
        withdrawn = F.sum(F.when(chosen, F.col("withdrawn_mw")).otherwise(0.0))
        exposed = F.sum(F.when(chosen, F.col("opening_mw") + F.col("entered_mw")))
        sums += [withdrawn.alias(f"withdrawn_mw_{when}"), F.when(exposed >= 0.001, withdrawn / exposed).alias(f"rate_{when}")]
    return rows.groupBy("county_id_fips", "resource_class", "ordinance_year").agg(*sums)


def withdrawals_after_ordinances(spark: SparkSession, root: str) -> DataFrame:
    """Whether queued megawatts are withdrawn faster once a county has an ordinance."""
    return build_withdrawals_after_ordinances(queue.county_queue_balance(spark, root), ordinances.collapse_ordinances(spark, root))


def build_siting_profile(counties: DataFrame, clean: DataFrame, communities: DataFrame, land: DataFrame, manual: DataFrame,
                         ports: DataFrame, tracts: DataFrame) -> DataFrame:
    """One row per county with what its sources say; what a source lacks stays null.

    A county that several community rows name qualifies if one of them does, and is unknown if none
    does and one is unknown.
    """
    county, qualifies = "county_id_fips", F.col("energy_community_qualifies")
    community = communities.groupBy(county).agg(
        F.when(F.bool_or(qualifies), True).when(F.count_if(qualifies.isNull()) == 0, False).alias("is_energy_community"))
    people = F.col("total_population")
    disadvantaged = tracts.groupBy(county).agg(F.try_divide(
        F.sum(F.when(F.col("is_disadvantaged"), people).otherwise(people * 0)), F.sum(people)).cast("double")
        .alias("disadvantaged_population_fraction"))
    found = counties.select(county)
    for part in (clean.select(county, F.col("total_mw").alias("clean_mw")), community,
                 land.select(county, F.col("federal_fraction_unprotected_land").alias("federal_fraction")),
                 manual.select(county, F.col("ordinance_via_self_maintained").alias("has_manual_ordinance")),
                 ports.select(county, F.col("offshore_wind_capacity_mw_via_ports").alias("offshore_mw_via_ports")),
                 disadvantaged):
        found = found.join(part, county, "left")
    return found


def county_siting_profile(spark: SparkSession, root: str) -> DataFrame:
    """Write the siting profile of every county; returns it."""
    profile = build_siting_profile(
        read_table(spark, root, "county_shapes"), queue.county_clean_capacity_mart(spark, root),
        county_context.energy_communities_load(spark, root), county_context.protected_land_load(spark, root),
        county_context.manual_ordinances_load(spark, root), offshore.offshore_county_exposure(spark, root),
        county_context.tract_indicators_load(spark, root))
    return warehouse.store({"county_siting_profile": warehouse.Table(profile, ["county_id_fips"])})[0]["county_siting_profile"]
