"""Place resolution against a gazetteer: exact lookups, towns and near misses.

Work is done once per distinct raw (state, county) pair and joined back, so
the cost follows the number of distinct spellings, not the number of rows.
The gazetteer is a fixed-size reference table; it is broadcast only after its
size is checked (``relational.broadcast_if_small``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import trim_all
from gridledger.operators.relational import broadcast_if_small
from gridledger.session import materialize

#: Trailing words that may be left off a county name.
COUNTY_SUFFIX = r"(?i)\s+(County|Parish|Borough|city)$"
#: Gazetteer place types that are towns rather than counties or states.
TOWN_TYPES = ["city", "town", "village", "CDP"]
#: Largest edit distance accepted for a misspelt county name.
MAX_EDIT_DISTANCE = 2

RESOLVED_COLUMNS = ["state_id_fips", "county_id_fips", "geocoded_locality_name",
                    "geocoded_locality_type", "geocoded_containing_county"]


def _key(col: Column) -> Column:
    return F.lower(trim_all(col))


def short_county_name(col: Column) -> Column:
    return F.regexp_replace(col, COUNTY_SUFFIX, "")


def state_keys(gazetteer: DataFrame) -> DataFrame:
    """(state_key, state_id_fips) for every state name and postal abbreviation."""
    states = gazetteer.select("state_id_fips", "state_name", "state_abbrev").distinct()
    keys = (states.select(_key(F.col("state_name")).alias("state_key"), "state_id_fips")
            .unionByName(states.select(_key(F.col("state_abbrev")).alias("state_key"), "state_id_fips")))
    return keys.groupBy("state_key").agg(F.min("state_id_fips").alias("state_id_fips"))


def county_rows(gazetteer: DataFrame) -> DataFrame:
    return (gazetteer.where(F.col("place_type") == "county")
            .select("state_id_fips", "county_id_fips", F.col("place_name").alias("county_long_name"))
            .distinct())


def county_keys(gazetteer: DataFrame) -> DataFrame:
    """(state_id_fips, county_key) -> one county; a full-name hit beats a short-name hit."""
    counties = county_rows(gazetteer)
    keyed = (counties.select("*", _key(F.col("county_long_name")).alias("county_key"), F.lit(0).alias("pref"))
             .unionByName(counties.select("*", _key(short_county_name(F.col("county_long_name"))).alias("county_key"),
                                          F.lit(1).alias("pref"))))
    best = F.min(F.struct("pref", "county_id_fips", "county_long_name"))
    return (keyed.groupBy("state_id_fips", "county_key").agg(best.alias("b"))
            .select("state_id_fips", "county_key", "b.county_id_fips", "b.county_long_name"))


def lookup_fips_pairs(pairs: DataFrame, gazetteer: DataFrame, state: str = "raw_state_name",
                      county: str = "raw_county_name", rows: int | None = None) -> DataFrame:
    """Exact state and county codes for distinct raw name pairs.

    State matches a name or abbreviation, county a county name with or
    without its suffix within that state; both trimmed and case-insensitive.
    """
    n = gazetteer.count() if rows is None else rows
    sk = broadcast_if_small(state_keys(gazetteer), n)
    ck = broadcast_if_small(county_keys(gazetteer), n)
    p = pairs.select(state, county).distinct()
    with_state = p.join(sk, _key(F.col(state)) == sk["state_key"], "left").drop("state_key")
    return (with_state
            .join(ck, (with_state["state_id_fips"] == ck["state_id_fips"])
                  & (_key(with_state[county]) == ck["county_key"]), "left")
            .select(with_state[state], with_state[county], with_state["state_id_fips"],
                    ck["county_id_fips"], ck["county_long_name"]))


def resolve_pairs(pairs: DataFrame, gazetteer: DataFrame, state: str = "raw_state_name",
                  county: str = "raw_county_name", rows: int | None = None) -> DataFrame:
    """Resolve distinct raw (state, county) pairs to counties.

    1. exact name hit (echoes the trimmed input, type ``county``);
    2. else a town of that state with that name (a leading ``City of``
       removed) that lies in exactly one county;
    3. else the single county of that state with the smallest edit distance
       (at most 2) to the input, by full or short name.
    Ties and misses leave every code null.
    """
    n = gazetteer.count() if rows is None else rows
    exact = lookup_fips_pairs(pairs, gazetteer, state, county, n)
    hits = exact.where(F.col("county_id_fips").isNotNull()).select(
        state, county, "state_id_fips", "county_id_fips",
        trim_all(F.col(county)).alias("geocoded_locality_name"),
        F.lit("county").alias("geocoded_locality_type"),
        trim_all(F.col(county)).alias("geocoded_containing_county"),
        F.lit(0).alias("step"))
    misses = (exact.where(F.col("county_id_fips").isNull() & F.col("state_id_fips").isNotNull()
                          & F.col(county).isNotNull())
              .select(state, county, "state_id_fips",
                      _key(F.col(county)).alias("input_key"),
                      _key(F.regexp_replace(trim_all(F.col(county)), r"(?i)^city of\s+", "")).alias("town_key")))

    towns = (gazetteer.where(F.col("place_type").isin(*TOWN_TYPES))
             .select("state_id_fips", _key(F.col("place_name")).alias("town_key"), "county_id_fips",
                     "place_name", "place_type", F.col("county_name").alias("county_long_name")))
    town_hits = (towns.groupBy("state_id_fips", "town_key")
                 .agg(F.count_distinct("county_id_fips").alias("n_counties"),
                      F.min(F.struct("county_id_fips", "place_name", "place_type", "county_long_name")).alias("t"))
                 .where(F.col("n_counties") == 1)
                 .select("state_id_fips", "town_key", "t.*"))
    town_hits = broadcast_if_small(town_hits, n)
    by_town = misses.join(town_hits, ["state_id_fips", "town_key"], "inner").select(
        state, county, "state_id_fips", "county_id_fips",
        F.col("place_name").alias("geocoded_locality_name"),
        F.col("place_type").alias("geocoded_locality_type"),
        F.col("county_long_name").alias("geocoded_containing_county"),
        F.lit(1).alias("step"))

    counties = broadcast_if_small(county_rows(gazetteer), n)
    long_key = _key(F.col("county_long_name"))
    short_key = _key(short_county_name(F.col("county_long_name")))
    dist = F.least(*[F.when(d >= 0, d) for d in (
        F.levenshtein(F.col("input_key"), long_key, MAX_EDIT_DISTANCE),
        F.levenshtein(F.col("input_key"), short_key, MAX_EDIT_DISTANCE))])
    code_num = F.col("county_id_fips").cast("long")
    candidates = (misses.join(counties, "state_id_fips", "inner")
                  .select(state, county, "state_id_fips", "county_id_fips", "county_long_name",
                          dist.alias("d"), code_num.alias("code_num"))
                  .where(F.col("d").isNotNull()))
    # the nearest county by smallest and by largest code: they agree only
    # when a single county attains the minimum distance
    at_min = (candidates.groupBy(state, county, "state_id_fips")
              .agg(F.min(F.struct("d", "code_num", "county_id_fips", "county_long_name")).alias("c"),
                   F.min(F.struct("d", (-F.col("code_num")).alias("neg"))).alias("c2"))
              .where(F.col("c.code_num") == -F.col("c2.neg")))
    by_spelling = at_min.select(
        state, county, "state_id_fips", "c.county_id_fips",
        F.col("c.county_long_name").alias("geocoded_locality_name"),
        F.lit("county").alias("geocoded_locality_type"),
        F.col("c.county_long_name").alias("geocoded_containing_county"),
        F.lit(2).alias("step"))

    resolved = hits.unionByName(by_town).unionByName(by_spelling)
    first = (resolved.groupBy(state, county)
             .agg(F.min(F.struct("step", *RESOLVED_COLUMNS)).alias("r"))
             .select(state, county, *[F.col(f"r.{c}").alias(c) for c in RESOLVED_COLUMNS]))
    all_pairs = pairs.select(state, county).distinct()
    return all_pairs.join(first, [all_pairs[state].eqNullSafe(first[state]),
                                  all_pairs[county].eqNullSafe(first[county])], "left").select(
        all_pairs[state], all_pairs[county], *[first[c] for c in RESOLVED_COLUMNS])


def attach_resolved(df: DataFrame, gazetteer: DataFrame, state: str = "raw_state_name",
                    county: str = "raw_county_name") -> DataFrame:
    """Add the resolved place columns to every row of ``df``."""
    pairs = resolve_pairs(df, gazetteer, state, county)
    left = df.drop(*[c for c in RESOLVED_COLUMNS if c in df.columns])
    cond = [left[state].eqNullSafe(pairs[state]), left[county].eqNullSafe(pairs[county])]
    return left.join(pairs, cond, "left").select(left["*"], *[pairs[c] for c in RESOLVED_COLUMNS])


def attach_fips(df: DataFrame, gazetteer: DataFrame, state: str, county: str,
                prefix: str = "", names: DataFrame | None = None) -> DataFrame:
    """Add exact-match ``state_id_fips`` and ``county_id_fips`` to every row.

    ``names`` may hold the same places as ``df`` where they are cheaper to read. The distinct
    places are written once and sent to the rows if few, so that a county with a large part of
    the rows is not gathered in one task.
    """
    pairs = broadcast_if_small(materialize(lookup_fips_pairs(df if names is None else names, gazetteer, state, county)))
    cond = [df[state].eqNullSafe(pairs[state]), df[county].eqNullSafe(pairs[county])]
    return df.join(pairs, cond, "left").select(
        df["*"], pairs["state_id_fips"].alias(prefix + "state_id_fips"),
        pairs["county_id_fips"].alias(prefix + "county_id_fips"))


def remap_geography(df: DataFrame, code: str = "county_id_fips",
                    crosswalk: dict[str, list[str]] | None = None,
                    raw_name: str | None = None) -> DataFrame:
    """Replace retired county codes; a split code copies the row per new code.

    ``crosswalk`` maps an old code to its new codes (one for a merge, several
    for a split). Rows with other codes, null included, are unchanged.
    """
    crosswalk = crosswalk if crosswalk is not None else DEFAULT_CROSSWALK
    spark = df.sparkSession
    cw = spark.createDataFrame([(old, new) for old, news in crosswalk.items() for new in news],
                               "old_code string, new_code string")
    out = df
    if raw_name:
        out = out.withColumn(raw_name, F.col(code))
    joined = out.join(F.broadcast(cw), out[code] == cw["old_code"], "left")
    return joined.select(*[F.coalesce(cw["new_code"], out[c]).alias(c) if c == code else out[c]
                           for c in out.columns])


#: Retired county codes and their replacements: a merge and a split.
DEFAULT_CROSSWALK = {"51515": ["51019"], "02261": ["02063", "02066"]}
