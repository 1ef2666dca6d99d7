"""Siting rules: setback, sound, height and ban rules per locality.

Rule values arrive as text (ranges, pairs, ``A + b`` formulas, placeholders)
in many units. The warehouse table carries canonical types and units, the
most restrictive value in meters, and whether a rule amounts to a ban.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions import rules as R
from gridledger.functions.text import trim_all
from gridledger.operators import aggregates, places
from gridledger.sources.tables import read_table


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "siting_rules")


def null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw value with placeholders nulled and its number."""
    d = _rules(spark, root).select("raw_value").distinct()
    return d.select("raw_value", R.clean_value(F.col("raw_value")).alias("clean_value"),
                    R.numeric_value(F.col("raw_value")).alias("numeric"))


def worst_case_value(spark: SparkSession, root: str) -> DataFrame:
    """Most restrictive number of each distinct (units, value)."""
    d = _rules(spark, root).select("raw_units", "raw_value").distinct()
    return d.select("raw_units", "raw_value",
                    R.worst_case_value(F.col("raw_value"), F.col("raw_units")).alias("value"))


def linear_setback(spark: SparkSession, root: str) -> DataFrame:
    """Meters of each distinct ``A + b`` setback value."""
    d = (_rules(spark, root).select("raw_units", "raw_value").distinct()
         .where(F.col("raw_value").rlike(R.LINEAR_PATTERN)))
    return d.select("raw_units", "raw_value", R.linear_setback(F.col("raw_value"), F.col("raw_units")).alias("meters"))


def build_standardized(rules: DataFrame) -> DataFrame:
    """Rules with their worst-case value and that value in meters."""
    value = R.worst_case_value(F.col("raw_value"), F.col("raw_units"))
    return (rules.withColumn("value", value)
            .withColumn("meters", R.to_meters(F.col("value"), F.col("raw_units"), F.col("energy_type"))))


def standardize_units(spark: SparkSession, root: str) -> DataFrame:
    """Every rule's value converted to meters where its unit allows."""
    return build_standardized(_rules(spark, root)).select("energy_type", "raw_units", "raw_value", "meters")


def sound_limit_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance to each distinct (energy type, dBA limit)."""
    r = _rules(spark, root).where(R.norm(F.col("raw_units")) == "dba")
    d = (r.select(R.norm(F.col("energy_type")).alias("energy_type"),
                  R.worst_case_value(F.col("raw_value"), F.col("raw_units")).alias("limit_dba"))
         .where(F.col("limit_dba").isNotNull()).distinct())
    return d.select("energy_type", "limit_dba",
                    R.sound_distance(F.col("limit_dba"), R.source_level(F.col("energy_type"))).alias("meters"))


def build_classified(rules: DataFrame, setbacks: bool = False) -> DataFrame:
    """Standardized rules with ban flags; ``setbacks`` first evaluates 'A + b' distances."""
    s = build_standardized(rules)
    if setbacks:
        s = s.withColumn("meters", F.coalesce("meters", R.linear_setback(F.col("raw_value"), F.col("raw_units"))))
    flags = R.ban_flags(F.col("energy_type"), F.col("raw_ordinance_type"), F.col("raw_units"),
                        F.col("value"), F.col("meters"))
    return s.withColumn("_f", flags).select("*", "_f.is_ban", "_f.is_de_facto_ban").drop("_f")


def classify_bans(spark: SparkSession, root: str) -> DataFrame:
    """Whether each rule is a ban and whether it is a de facto ban."""
    return build_classified(_rules(spark, root)).select(
        R.norm(F.col("energy_type")).alias("energy_type"), "raw_ordinance_type", "raw_value",
        "is_ban", "is_de_facto_ban")


def build_county_bans(classified: DataFrame, gazetteer: DataFrame) -> DataFrame:
    located = places.attach_resolved(classified, gazetteer, "raw_state_name", "raw_county_name")
    e = R.norm(F.col("energy_type"))
    return (located.where(F.col("county_id_fips").isNotNull()).groupBy("county_id_fips").agg(
        F.bool_or((e == "solar") & F.col("is_ban")).alias("has_solar_ban"),
        F.bool_or((e == "wind") & F.col("is_ban")).alias("has_wind_ban"),
        F.bool_or(F.col("is_de_facto_ban")).alias("has_de_facto_ban")))


def county_ban_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each county has any solar ban, wind ban or de facto ban."""
    return build_county_bans(build_classified(_rules(spark, root)), read_table(spark, root, "place_gazetteer"))


def describe_rule_values(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of rule distances per energy and ordinance type."""
    s = build_standardized(_rules(spark, root)).withColumn("energy_type", R.norm(F.col("energy_type")))
    return aggregates.describe_groups(s, ["energy_type", "raw_ordinance_type"], "meters")


def siting_rules_load(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse siting rules: canonical energy, type and units, county codes,
    the worst-case value and meters ('A + b' setbacks evaluated), and ban flags."""
    rules = _rules(spark, root)
    c = build_classified(rules, setbacks=True)
    located = places.attach_resolved(c, read_table(spark, root, "place_gazetteer"),
                                     "raw_state_name", "raw_county_name")
    return located.select(
        "state_id_fips", "county_id_fips", "raw_state_name", "raw_county_name", "raw_township",
        R.norm(F.col("energy_type")).alias("energy_type"),
        R.norm(F.col("raw_ordinance_type")).alias("ordinance_type"),
        R.norm(F.col("raw_units")).alias("units"),
        "raw_value", "value", "meters", "year_enacted",
        trim_all(F.col("raw_comment")).alias("comment"), "is_ban", "is_de_facto_ban")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what some of
# the jobs above return; the tests compare the jobs with it.

NULL_SENTINELS_SQL = r"""
WITH d AS (SELECT DISTINCT raw_value FROM siting_rules),
t AS (SELECT raw_value, regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS v FROM d)
SELECT raw_value,
       CASE WHEN lower(v) NOT IN ('', 'tbd', 'n/a', '-', 'varies') THEN v END AS clean_value,
       TRY_CAST(replace(CASE WHEN lower(v) NOT IN ('', 'tbd', 'n/a', '-', 'varies') THEN v END, ',', '') AS DOUBLE)
         AS numeric
FROM t
"""

WORST_CASE_VALUE_SQL = r"""
WITH d AS (SELECT DISTINCT raw_units, raw_value FROM siting_rules),
p AS (
  SELECT raw_units, raw_value,
         list_filter(list_transform(string_split_regex(replace(raw_value, ',', ''), '[/-]'),
                                    lambda x: TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE)),
                     lambda x: x IS NOT NULL) AS nums
  FROM d)
SELECT raw_units, raw_value,
       CASE WHEN len(nums) > 0 THEN
         CASE WHEN lower(regexp_replace(raw_units, '^\s+|\s+$', '', 'g')) = 'dba' THEN list_min(nums)
              ELSE list_max(nums) END
       END AS value
FROM p
"""

LINEAR_SETBACK_SQL = r"""
WITH d AS (SELECT DISTINCT raw_units, raw_value FROM siting_rules
           WHERE regexp_matches(raw_value, '^\s*([-+]?(?:\d+\.?\d*|\.\d+))\s*\+\s*([-+]?(?:\d+\.?\d*|\.\d+))\s*$'))
SELECT raw_units, raw_value,
  CAST(regexp_extract(raw_value, '^\s*([-+]?(?:\d+\.?\d*|\.\d+))\s*\+', 1) AS DOUBLE) * 151.0
  + CAST(regexp_extract(raw_value, '\+\s*([-+]?(?:\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE)
    * CASE WHEN contains(lower(regexp_replace(raw_units, '^\s+|\s+$', '', 'g')), 'meters') THEN 1.0 ELSE 0.3048 END
  AS meters
FROM d
"""
