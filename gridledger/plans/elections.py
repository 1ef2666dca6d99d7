"""Local elections: entity tables from a flat race table, and the next
county-commission elections per county.

The flat table has one row per race and county it covers:
``election_id, election_name, election_day, position_id, position_name,
race_id, is_primary, is_runoff, seats, frequency, county_id_fips``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.text import normalize_code
from gridledger.operators import places, relational, reshape
from gridledger.plans.release import store_tables
from gridledger.sources.tables import read_table

#: Entity tables: (key columns, attribute columns); a table without
#: attributes is a link table.
ELECTION_ENTITIES = {
    "elections": (["election_id"], ["election_name", "election_day"]),
    "positions": (["position_id"], ["position_name", "seats", "frequency"]),
    "races": (["race_id"], ["election_id", "position_id", "is_primary", "is_runoff"]),
    "position_counties": (["position_id", "county_id_fips"], []),
}

#: Position names that are county commission seats.
COMMISSION_PATTERN = r"(?i)county (commission|board of (supervisors|commissioners))"

#: Normalized positions that are county commissions and their like.
COMMISSION_POSITIONS = [910, 912]

ELECTION_KINDS = ["general", "primary", "runoff"]


def build_election_entities(races: DataFrame) -> dict[str, DataFrame]:
    """Elections, positions, races and position-county links. Where rows of
    one key disagree, the row of the latest election wins."""
    flat = races.withColumns({
        "county_id_fips": normalize_code(F.col("county_id_fips"), 5),
        "is_primary": F.coalesce(F.col("is_primary").cast("boolean"), F.lit(False)),
        "is_runoff": F.coalesce(F.col("is_runoff").cast("boolean"), F.lit(False)),
    })
    return reshape.normalize_entities(flat, ELECTION_ENTITIES, latest="election_day")


def build_next_county_elections(races: DataFrame, as_of: str, commission: Column | None = None) -> DataFrame:
    """Per county, the earliest general, primary and run-off county
    commission election on or after ``as_of``: its date, seats up, number
    of races and the most common term length (ties to the shorter).
    ``commission`` tells commission races; without it their position names do.

    Seats and races are summed per county and election day first (partial
    aggregates), so a county with many races never gathers them in one row.
    """
    kind = (F.when(F.coalesce(F.col("is_runoff").cast("boolean"), F.lit(False)), "runoff")
            .when(F.coalesce(F.col("is_primary").cast("boolean"), F.lit(False)), "primary")
            .otherwise("general"))
    if commission is None:
        commission = F.col("position_name").rlike(COMMISSION_PATTERN)
    rows = (races.where(commission
                        & (F.col("election_day") >= F.lit(as_of).cast("date")))
            .select(normalize_code(F.col("county_id_fips"), 5).alias("county_id_fips"),
                    F.col("election_day").cast("date").alias("election_day"), kind.alias("kind"),
                    "race_id", F.col("seats").cast("long").alias("seats"), "frequency")
            .where(F.col("county_id_fips").isNotNull())
            .dropDuplicates(["county_id_fips", "race_id"]))
    per_day = rows.groupBy("county_id_fips", "kind", "election_day").agg(
        F.sum("seats").alias("seats"), F.count(F.lit(1)).alias("n_races"),
        F.mode("frequency", deterministic=True).alias("frequency"))
    first = relational.first_per_key(per_day, ["county_id_fips", "kind"], ["election_day"])
    picks = [F.max(F.when(F.col("kind") == k, F.struct("election_day", "seats", "n_races", "frequency")))
             .alias(k) for k in ELECTION_KINDS]
    wide = first.groupBy("county_id_fips").agg(*picks)
    return wide.select("county_id_fips", *[F.col(f"{k}.{f}").alias(f"next_{k}_{f}")
                                            for k in ELECTION_KINDS
                                            for f in ("election_day", "seats", "n_races", "frequency")])


def load_races(spark: SparkSession, root: str) -> DataFrame:
    """One row per race and county that it covers, with the county's code."""
    races = read_table(spark, root, "election_races").withColumn("raw_county", F.explode_outer(F.array_distinct("counties")))
    coded = places.attach_fips(races, read_table(spark, root, "place_gazetteer"), "raw_state", "raw_county")
    return coded.withColumnRenamed("number_of_seats", "seats").drop("counties", "raw_county")


def election_entities_load(spark: SparkSession, root: str) -> DataFrame:
    """Write elections, positions, races and the counties of positions; returns the rows of each."""
    return store_tables(spark, build_election_entities(load_races(spark, root)))


def next_county_elections(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The next general, primary and run-off commission election of each county.

    ``as_of`` is a date; without it, elections of the table's last twelve months count as next.
    """
    if as_of is None:
        last = F.add_months(F.max(F.col("election_day").cast("date")), -12).cast("string")
        as_of = read_table(spark, root, "election_races").agg(last.alias("day")).first().day
    return build_next_county_elections(load_races(spark, root), as_of,
                                       F.col("normalized_position_id").isin(*COMMISSION_POSITIONS))
