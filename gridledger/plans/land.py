"""How much of each county is tribal or protected land, measured on the polygons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.overlay import overlay_area
from gridledger.sources.tables import read_table

KINDS = ("tribal", "protected")
#: Grid cell of the overlay, in degrees: small enough that a county dense with shapes is spread over many tasks.
CELL = 0.25


def managed_shapes(land: DataFrame, *kinds: str) -> DataFrame:
    """The distinct polygons of some kinds of land. A ring named by its content counts once."""
    return (land.where(F.col("kind").isin(*kinds) & F.col("ring_lon").isNotNull() & F.col("ring_lat").isNotNull())
            .select(F.sha2(F.to_json(F.struct("ring_lon", "ring_lat")), 256).alias("shape_id"), "ring_lon", "ring_lat")
            .dropDuplicates(["shape_id"]))


def _zones(counties: DataFrame) -> DataFrame:
    return counties.select(F.col("county_id_fips").alias("zone_id"), "ring_lon", "ring_lat")


def _share_of_land(km2: Column) -> Column:
    """Part of a county's land area, at most 1, null without land."""
    share = F.try_divide(km2, F.col("land_area_m2") / 1e6)
    return F.when(share > 1, 1.0).otherwise(share)


def build_restricted_land(counties: DataFrame, land: DataFrame) -> DataFrame:
    """Square kilometres of each county under tribal land, protected land, and either of them.

    Overlapping polygons count once. The area under either is never below the greater of the two
    nor above their sum.
    """
    found = counties.select("county_id_fips", "land_area_m2")
    for name, kinds in (("tribal", KINDS[:1]), ("protected", KINDS[1:]), ("either", KINDS)):
        covered = overlay_area(_zones(counties), managed_shapes(land, *kinds), cell=CELL).select(
            F.col("zone_id").alias("county_id_fips"), F.col("covered_km2").alias(f"{name}_km2"))
        found = found.join(covered, "county_id_fips", "left").fillna(0.0, [f"{name}_km2"])
    restricted = F.least(F.greatest("either_km2", "tribal_km2", "protected_km2"), F.col("tribal_km2") + F.col("protected_km2"))
    return found.withColumn("restricted_km2", restricted).select(
        "county_id_fips", "tribal_km2", "protected_km2", "restricted_km2",
        _share_of_land(F.col("restricted_km2")).alias("restricted_frac"))


def county_restricted_land(spark: SparkSession, root: str) -> DataFrame:
    """Tribal and protected land of every county."""
    return build_restricted_land(read_table(spark, root, "county_shapes"), read_table(spark, root, "managed_land"))


def county_overlay_area(spark: SparkSession, root: str) -> DataFrame:
    """Area of each county, the part under tribal or protected land, and its share of all and of dry land."""
    counties = read_table(spark, root, "county_shapes")
    covered = overlay_area(_zones(counties), managed_shapes(read_table(spark, root, "managed_land"), *KINDS), cell=CELL)
    return (covered.withColumnRenamed("zone_id", "county_id_fips")
            .join(counties.select("county_id_fips", "land_area_m2"), "county_id_fips", "left")
            .select("county_id_fips", "area_km2", "covered_km2", "covered_share",
                    F.bround(_share_of_land(F.col("covered_km2")), 2).alias("covered_share_of_land")))
