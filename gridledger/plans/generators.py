"""Generator change log warehouse, status time series and plant analytics.

The monthly generator report arrives as a change log: one row per generator
and month in which something changed, valid until the generator's next
report. The warehouse table adds county codes, a numeric status and a grid
region; marts derive current generators, per-period status, first entry into
each status, dominant plant fuels, emissions and capacity factors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions import vocab
from gridledger.functions.emissions import existing_co2e_tonnes
from gridledger.functions.text import trim_all
from gridledger.operators import aggregates, places, quality, relational, temporal
from gridledger.session import materialize
from gridledger.sources import warehouse
from gridledger.sources.tables import read_table

GENERATOR_KEY = ["plant_id_eia", "generator_id", "report_date"]
GENERATOR = ["plant_id_eia", "generator_id"]
STATUS_CODES = sorted(set(vocab.GENERATOR_STATUS_CODES.values()))


def _changelog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "generator_changelog")


def _fuel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fuel_monthly")


def distinct_records(changelog: DataFrame) -> DataFrame:
    """One row per (plant, generator, report date); rows sharing a key are copies."""
    return changelog.dropDuplicates(GENERATOR_KEY)


# ---------------------------------------------------------------------------
# Warehouse


def build_region_donors(changelog: DataFrame) -> DataFrame:
    """Balancing authorities that point to exactly one grid region.

    Donors are the distinct records of the table's latest report date with a region.
    """
    latest = changelog.agg(F.max("report_date").alias("_latest"))
    donors = (distinct_records(changelog.where(F.col("report_date") == latest.scalar()))
              .where(F.col("iso_rto_code").isNotNull())
              .select(trim_all(F.col("balancing_authority_code_eia")).alias("ba"), "iso_rto_code"))
    return (donors.groupBy("ba").agg(F.count_distinct("iso_rto_code").alias("n"),
                                     F.min("iso_rto_code").alias("imputed_region"))
            .where((F.col("n") == 1) & F.col("ba").isNotNull()).select("ba", "imputed_region"))


def impute_region(changelog: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """Add ``iso_region``: the reported region, else the single region of the
    row's balancing authority among the latest donors, else null.

    Donors are sought in ``reports``, by default in the rows themselves. There is one for each
    balancing authority at most, so they go to the rows: dealt by their few authorities, most
    rows would meet in a few tasks.
    """
    donors = relational.broadcast_if_small(materialize(build_region_donors(changelog if reports is None else reports)))
    j = changelog.join(donors, trim_all(changelog["balancing_authority_code_eia"]) == donors["ba"], "left")
    return j.select(changelog["*"], F.coalesce(F.col("iso_rto_code"), F.col("imputed_region")).alias("iso_region"))


def build_history(changelog: DataFrame, gazetteer: DataFrame,
                  crosswalk: dict[str, list[str]] | None = None) -> DataFrame:
    """Warehouse change log: distinct records with county and state codes,
    numeric status, trimmed balancing authority and imputed grid region."""
    records = distinct_records(changelog)
    remapped = places.remap_geography(records, "county_id_fips", crosswalk)
    filled = places.attach_fips(remapped, gazetteer, "state", "county", prefix="_text_", names=changelog)
    county = F.coalesce(F.col("county_id_fips"), F.col("_text_county_id_fips"))
    with_codes = filled.withColumn("county_id_fips", county).drop("_text_state_id_fips", "_text_county_id_fips")
    with_region = impute_region(with_codes, changelog)
    return with_region.withColumns({
        "state_id_fips": F.substring("county_id_fips", 1, 2),
        "status_code": vocab.generator_status_code(F.col("operational_status_code")),
        "balancing_authority_code_eia": trim_all(F.col("balancing_authority_code_eia")),
    })


HISTORY_COLUMNS = ["plant_id_eia", "generator_id", "report_date", "valid_until_date", "status_code",
                   "capacity_mw", "county_id_fips", "state_id_fips", "balancing_authority_code_eia",
                   "iso_region"]


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return build_history(_changelog(spark, root), read_table(spark, root, "place_gazetteer"))


def generator_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Write and check the generator change log and its status codes; returns the change log."""
    return warehouse.store(history_tables(load_history(spark, root)))[0]["generator_history"]


def status_code_table(spark: SparkSession) -> DataFrame:
    """The numeric generator status codes and their labels."""
    return spark.createDataFrame(sorted(vocab.GENERATOR_STATUS_LABELS.items()), "code long, label string")


def history_tables(history: DataFrame) -> dict[str, warehouse.Table]:
    """The change log and its status codes, with what must hold for them."""
    return {
        "generator_status_codes": warehouse.Table(status_code_table(history.sparkSession), ["code"]),
        "generator_history": warehouse.Table(
            history.select(*HISTORY_COLUMNS), GENERATOR_KEY, {"status_code": ("generator_status_codes", "code")},
            {"capacity_not_negative": F.col("capacity_mw") >= 0}),
    }


def impute_iso_region(spark: SparkSession, root: str) -> DataFrame:
    """Grid region of every distinct change-log record, imputed where possible."""
    changelog = _changelog(spark, root)
    return impute_region(distinct_records(changelog), changelog).select(*GENERATOR_KEY, "iso_region")


def remap_geography(spark: SparkSession, root: str) -> DataFrame:
    """Every change-log row with its original and remapped county code."""
    rows = _changelog(spark, root).select(*GENERATOR_KEY, "county_id_fips")
    return places.remap_geography(rows, "county_id_fips", raw_name="county_id_fips_raw").select(
        *GENERATOR_KEY, "county_id_fips_raw", "county_id_fips")


def patch_values(spark: SparkSession, root: str, where: str = "SWPP ", value: str = "SWPP",
                 expected: int | None = None) -> DataFrame:
    """Set the balancing authority of rows equal to ``where`` to ``value``,
    only when the number of matching rows equals ``expected``."""
    from gridledger.operators.cleaning import patch_values as patch
    rows = _changelog(spark, root).select(*GENERATOR_KEY, "balancing_authority_code_eia")
    return patch(rows, F.col("balancing_authority_code_eia") == where,
                 {"balancing_authority_code_eia": F.lit(value)}, expected)


# ---------------------------------------------------------------------------
# Marts


def build_status_timeseries(history: DataFrame, freq: str = "month", lookback_years: int = 3) -> DataFrame:
    """Status and capacity of every generator at each period end.

    Spells are (generator, status, capacity) groups from the earliest report
    to the latest end (open ends take the table's latest end), moved to
    month end. Each spell is expanded to the period ends it holds inside the
    spine, and the latest-starting spell wins per period.
    """
    per_year = {"month": 12, "quarter": 4, "year": 1}[freq]
    step = {"month": 1, "quarter": 3, "year": 12}[freq]
    table_end = history.agg(F.max("valid_until_date").alias("_table_end"))
    spells = (relational.with_scalars(history, table_end)
              .groupBy(*GENERATOR, "status_code", "capacity_mw")
              .agg(F.min("report_date").alias("start"),
                   F.max(F.coalesce(F.col("valid_until_date"), F.col("_table_end"))).alias("end"),
                   F.first("_table_end").alias("_table_end"))
              .withColumn("end", F.last_day("end")))
    final = F.last_day(F.col("_table_end"))
    # the last complete period end on or before the final month end
    last_period = F.last_day(F.add_months(
        F.trunc(F.add_months(final, 1 - step), {"month": "month", "quarter": "quarter", "year": "year"}[freq]),
        step - 1))
    first_period = F.last_day(F.add_months(last_period, -step * (per_year * lookback_years - 1)))
    bounded = spells.select("*", first_period.alias("p0"), last_period.alias("p1"))
    # first period end on the spine at or after the spell start
    months_from_p0 = F.months_between(F.last_day("start"), F.col("p0")).cast("int")
    k0 = F.greatest(F.lit(0), F.ceil(months_from_p0 / step).cast("int"))
    first_on_spine = F.last_day(F.add_months(F.col("p0"), k0 * step))
    hi = F.least(F.col("p1"), F.col("end"))
    held = bounded.select(
        *GENERATOR, "status_code", "capacity_mw", "start",
        F.when(first_on_spine <= hi, F.sequence(first_on_spine, hi, F.expr(f"INTERVAL {step} MONTHS")))
        .alias("ends"))
    points = (held.select(*GENERATOR, "status_code", "capacity_mw", "start", F.explode("ends").alias("pe"))
              .select(*GENERATOR, "status_code", "capacity_mw", "start", F.last_day("pe").alias("period_end"))
              .where(F.col("start") <= F.col("period_end").cast("timestamp_ntz")))
    best = (points.groupBy(*GENERATOR, "period_end")
            .agg(F.max(F.struct("start", "status_code", "capacity_mw")).alias("b"))
            .select(*GENERATOR, "period_end", "b.status_code", "b.capacity_mw"))
    # the spine bounds depend only on the table's end, a scalar subquery
    end = F.last_day(table_end.scalar())
    p1 = F.last_day(F.add_months(
        F.trunc(F.add_months(end, 1 - step), {"month": "month", "quarter": "quarter", "year": "year"}[freq]),
        step - 1))
    p0 = F.last_day(F.add_months(p1, -step * (per_year * lookback_years - 1)))
    spine = (history.select(*GENERATOR).distinct()
             .select(*GENERATOR, F.explode(F.sequence(p0, p1, F.expr(f"INTERVAL {step} MONTHS"))).alias("pe"))
             .select(*GENERATOR, F.last_day("pe").alias("period_end")))
    return spine.join(best, [*GENERATOR, "period_end"], "left").select(
        *GENERATOR, "period_end", "status_code", "capacity_mw")


def generator_status_timeseries_mart(spark: SparkSession, root: str, freq: str = "month",
                                     lookback_years: int = 3) -> DataFrame:
    """Status and capacity of every generator at each month end of the last three years.

    The history is read for the spells and again for the spine, so what both need of it is
    written once to the shared checkpoint folder first."""
    history = materialize(load_history(spark, root).select(*GENERATOR_KEY, "valid_until_date", "status_code", "capacity_mw"))
    series = build_status_timeseries(history, freq, lookback_years)
    return warehouse.store_mart("generator_status_timeseries", series)


def build_transition_dates(history: DataFrame, changelog: DataFrame) -> DataFrame:
    """First date in each status per generator, with latest report dates and name."""
    names = (changelog.groupBy(*GENERATOR)
             .agg(F.max_by("plant_name_eia", "report_date").alias("plant_name_eia")))
    firsts = history.groupBy(*GENERATOR).agg(
        *[F.min(F.when(F.col("status_code") == c, F.col("report_date"))).alias(f"date_entered_{c}")
          for c in STATUS_CODES],
        F.max("report_date").alias("latest_report_date"))
    table_latest = history.agg(F.max("report_date").alias("table_latest_report_date"))
    return (relational.with_scalars(firsts.join(names, GENERATOR, "left"), table_latest)
            .select(*GENERATOR, "plant_name_eia", *[f"date_entered_{c}" for c in STATUS_CODES],
                    "latest_report_date", "table_latest_report_date"))


def generator_transition_dates_mart(spark: SparkSession, root: str) -> DataFrame:
    """First date each generator entered each status."""
    changelog = _changelog(spark, root)
    return build_transition_dates(load_history(spark, root), changelog)


def build_latest_generators(history: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Rows valid at the table's greatest end date, with state and county names."""
    states = (gazetteer.where(F.col("place_type") == "state")
              .groupBy("state_id_fips").agg(F.min("place_name").alias("state_name")))
    counties = (gazetteer.where(F.col("place_type") == "county")
                .groupBy("county_id_fips").agg(F.min("place_name").alias("county_name")))
    n = gazetteer.count()
    latest = temporal.latest_snapshot(history.where(F.col("valid_until_date").isNotNull()), "valid_until_date")
    return (latest.join(relational.broadcast_if_small(states, n), "state_id_fips", "left")
            .join(relational.broadcast_if_small(counties, n), "county_id_fips", "left"))


def latest_generators_mart(spark: SparkSession, root: str) -> DataFrame:
    """Generators valid at the table's greatest end date."""
    latest = build_latest_generators(load_history(spark, root), read_table(spark, root, "place_gazetteer"))
    return warehouse.store_mart("latest_generators", latest.select(
        "plant_id_eia", "generator_id", "report_date", "status_code", "capacity_mw", "county_id_fips",
        "state_name", "county_name"))


def capacity_share_by_technology(spark: SparkSession, root: str) -> DataFrame:
    """Each technology's percentage of current existing capacity."""
    history = load_history(spark, root)
    latest = build_latest_generators(history, read_table(spark, root, "place_gazetteer"))
    existing = latest.where(F.col("status_code") == 7)
    return relational.share_of_total(existing, ["technology_description"], "capacity_mw").select(
        "technology_description", "capacity_mw", "share_pct")


def generators_as_of(spark: SparkSession, root: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Each generator's last change-log record strictly before ``cutoff``."""
    records = distinct_records(_changelog(spark, root))
    return temporal.state_as_of(records, GENERATOR, "report_date", cutoff).select(
        *GENERATOR, "report_date", "operational_status_code", "capacity_mw")


def generator_status_transitions(spark: SparkSession, root: str, old: str = "2023-01-01",
                                 new: str = "2024-01-01") -> DataFrame:
    """Generator counts and capacity per (status at old, status at new) pair."""
    records = distinct_records(_changelog(spark, root))
    a = temporal.state_as_of(records, GENERATOR, "report_date", old)
    b = temporal.state_as_of(records, GENERATOR, "report_date", new)
    return quality.transition_matrix(
        a.select(*GENERATOR, "operational_status_code", "capacity_mw"),
        b.select(*GENERATOR, "operational_status_code", "capacity_mw"),
        GENERATOR, "operational_status_code", "capacity_mw")


def generator_period_join(spark: SparkSession, root: str) -> DataFrame:
    """Every quarter end paired with every record interval that contains it."""
    records = distinct_records(_changelog(spark, root)).select(*GENERATOR_KEY, "valid_until_date")
    intervals = records.withColumn(
        "end", F.last_day(F.add_months(F.col("valid_until_date"), -1)))
    return temporal.interval_period_ends(intervals, "report_date", "end", "quarter").select(
        *GENERATOR_KEY, "period_end")


# ---------------------------------------------------------------------------
# Checks


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Change-log keys that occur more than once, with their count."""
    return quality.duplicate_keys(_changelog(spark, root), GENERATOR_KEY)


REQUIRED_COLUMNS = ["plant_id_eia", "generator_id", "report_date", "capacity_mw", "prime_mover_code",
                    "energy_source_code_1", "state", "county"]


def check_key_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the change log's key and required columns."""
    return quality.null_counts(_changelog(spark, root), REQUIRED_COLUMNS)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Fuel rows whose plant has no generator record, counted per plant."""
    fuel = _fuel(spark, root).select("plant_id_eia")
    plants = _changelog(spark, root).select("plant_id_eia")
    return (quality.orphans(fuel, plants, ["plant_id_eia"])
            .groupBy("plant_id_eia").agg(F.count(F.lit(1)).alias("n_rows")))


def check_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Generators whose constant attributes take more than one value."""
    return quality.dependency_conflicts(_changelog(spark, root), GENERATOR,
                                        ["prime_mover_code", "energy_source_code_1", "state"])


# ---------------------------------------------------------------------------
# Fuel, generation and emissions

FUEL_KEY = ["plant_id_eia", "report_date", "fuel_type_code_pudl", "energy_source_code"]
MEASURES = ["net_generation_mwh", "fuel_consumed_mmbtu"]


def build_merged_fuel(fuel: DataFrame) -> DataFrame:
    """Combined-cycle parts CA and CT summed into one CC prime mover."""
    return aggregates.merge_categories(fuel, FUEL_KEY, "prime_mover_code", ["CA", "CT"], "CC", MEASURES)


def merge_combined_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fuel rows with combined-cycle parts merged."""
    return build_merged_fuel(_fuel(spark, root)).select(*FUEL_KEY, "prime_mover_code", *MEASURES)


def _latest_year(df: DataFrame, col: str = "report_date") -> DataFrame:
    return df.agg(F.year(F.max(col)).alias("_year"))


def existing_plant_emissions_mart(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Annual CO2 tonnes per existing plant, from fuel burned or generation."""
    merged = build_merged_fuel(_fuel(spark, root))
    yr = (_latest_year(merged) if year is None else spark.range(1).select(F.lit(year).alias("_year")))
    rows = relational.with_scalars(merged, yr).where(F.year("report_date") == F.col("_year"))
    t = existing_co2e_tonnes(F.col("fuel_type_code_pudl"), F.col("prime_mover_code"),
                             F.col("fuel_consumed_mmbtu"), F.col("net_generation_mwh"))
    return warehouse.store_mart("existing_plant_emissions", (
        rows.groupBy("plant_id_eia", F.col("_year").cast("int").alias("report_year"))
        .agg(F.coalesce(F.sum(t), F.lit(0.0)).alias("co2e_tonnes"))))


def _last_rows_in_year(records: DataFrame, year_col: str = "_year") -> DataFrame:
    """Each generator's row at its last report date within the chosen year."""
    in_year = records.where(F.year("report_date") == F.col(year_col))
    return relational.keep_best_per_key(in_year, GENERATOR, ["report_date"])


def build_latest_plants(history: DataFrame, fuel: DataFrame, year: int | None = None) -> DataFrame:
    """Existing plants of one year with their dominant fuel and location."""
    spark = history.sparkSession
    yr = (_latest_year(history) if year is None else spark.range(1).select(F.lit(year).alias("_year")))
    records = relational.with_scalars(history, yr)
    last = _last_rows_in_year(records).where(F.col("operational_status_code").isin(*vocab.EXISTING_STATUS_CODES))
    cap = last.groupBy("plant_id_eia", "fuel_type_code_pudl").agg(F.sum("capacity_mw").alias("capacity_mw"))
    gen = (relational.with_scalars(fuel, yr).where(F.year("report_date") == F.col("_year"))
           .groupBy("plant_id_eia", "fuel_type_code_pudl")
           .agg(F.sum(F.coalesce(F.col("net_generation_mwh"), F.lit(0.0))).alias("generation_mwh")))
    per_fuel = (cap.join(gen, ["plant_id_eia", "fuel_type_code_pudl"], "left")
                .withColumn("generation_mwh", F.coalesce(F.col("generation_mwh"), F.lit(0.0))))
    dominant = aggregates.dominant_category(per_fuel, ["plant_id_eia"], "fuel_type_code_pudl",
                                            ["generation_mwh", "capacity_mw"])
    totals = per_fuel.groupBy("plant_id_eia").agg(F.sum("capacity_mw").alias("total_capacity_mw"))
    dom = (dominant.join(per_fuel, ["plant_id_eia", "fuel_type_code_pudl"], "inner")
           .select("plant_id_eia", "fuel_type_code_pudl", F.col("capacity_mw").alias("dominant_capacity_mw")))
    # latest first-OP date among the dominant fuel's qualifying generators
    first_op = (history.where(F.col("operational_status_code") == "OP")
                .groupBy(*GENERATOR).agg(F.min("report_date").alias("first_op")))
    op_dates = (last.select(*GENERATOR, "fuel_type_code_pudl").join(first_op, GENERATOR, "inner")
                .join(dom.select("plant_id_eia", "fuel_type_code_pudl"), ["plant_id_eia", "fuel_type_code_pudl"],
                      "left_semi")
                .groupBy("plant_id_eia").agg(F.max("first_op").alias("latest_operating_date")))
    county = history.groupBy("plant_id_eia").agg(F.min("county_id_fips").alias("county_id_fips"))
    return (dom.join(totals, "plant_id_eia").join(op_dates, "plant_id_eia", "left")
            .join(county, "plant_id_eia", "left")
            .select("plant_id_eia", "fuel_type_code_pudl", "dominant_capacity_mw", "total_capacity_mw",
                    "latest_operating_date", "county_id_fips"))


def latest_plants_mart(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Existing plants in a year: dominant fuel, its capacity, operating date and county.

    The history feeds three aggregations, so it is written once first."""
    plants = build_latest_plants(materialize(load_history(spark, root)), _fuel(spark, root), year)
    return warehouse.store_mart("latest_plants", plants)


SIZE_BANDS = [(110.0, "up to 110 MW"), (450.0, "up to 450 MW"), (None, "over 450 MW")]


def size_band(mw) -> "F.Column":
    out = None
    for top, label in SIZE_BANDS:
        cond = mw <= top if top is not None else F.lit(True)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return F.when(mw.isNotNull(), out)


def _full_year(fuel: DataFrame, year: int | None) -> DataFrame:
    spark = fuel.sparkSession
    if year is not None:
        return spark.range(1).select(F.lit(year).alias("_year"))
    last = fuel.agg(F.max("report_date").alias("m"))
    return last.select(F.when(F.month("m") == 12, F.year("m")).otherwise(F.year("m") - 1).alias("_year"))


def build_capacity_factors(fuel: DataFrame, changelog: DataFrame, year: int | None = None) -> DataFrame:
    """Capacity factor and heat rate per plant and fuel for one full year."""
    yr = _full_year(fuel, year)
    gen = (relational.with_scalars(fuel, yr).where(F.year("report_date") == F.col("_year"))
           .groupBy("plant_id_eia", "fuel_type_code_pudl", "_year")
           .agg(F.sum("net_generation_mwh").alias("mwh"), F.sum("fuel_consumed_mmbtu").alias("mmbtu")))
    records = relational.with_scalars(distinct_records(changelog), yr)
    last = _last_rows_in_year(records).where(F.col("operational_status_code") == "OP")
    cap = last.groupBy("plant_id_eia", "fuel_type_code_pudl").agg(F.sum("capacity_mw").alias("capacity_mw"))
    j = gen.join(cap, ["plant_id_eia", "fuel_type_code_pudl"], "inner")
    hours = F.when(F.dayofyear(F.make_date(F.col("_year"), F.lit(12), F.lit(31))) == 366, 8784).otherwise(8760)
    return j.select(
        "plant_id_eia", "fuel_type_code_pudl", "capacity_mw",
        F.try_divide(F.col("mwh"), F.col("capacity_mw") * hours).alias("capacity_factor"),
        F.try_divide(F.col("mmbtu"), F.col("mwh")).alias("heat_rate"),
        size_band(F.col("capacity_mw")).alias("size_band"))


def plant_capacity_factors(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Capacity factor and heat rate per plant and fuel."""
    return build_capacity_factors(_fuel(spark, root), _changelog(spark, root), year)


def capacity_factor_by_band(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Mean capacity factor per fuel and size band."""
    cf = plant_capacity_factors(spark, root, year)
    return cf.groupBy("fuel_type_code_pudl", "size_band").agg(
        F.avg("capacity_factor").alias("mean_capacity_factor"), F.count(F.lit(1)).alias("n_plants"))


def rolling_generation_mean(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Trailing n-row mean of each plant's monthly net generation."""
    monthly = (_fuel(spark, root).groupBy("plant_id_eia", "report_date")
               .agg(F.sum("net_generation_mwh").alias("net_generation_mwh")))
    return temporal.rolling_mean(monthly, ["plant_id_eia"], "report_date", "net_generation_mwh", n, "rolling_mean")


THERMAL_FUELS = ["gas", "coal", "oil"]


def heat_rate_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of fuel burned on generation for thermal plant-months, by fuel."""
    rows = (_fuel(spark, root)
            .where(F.col("fuel_type_code_pudl").isin(*THERMAL_FUELS)
                   & F.col("net_generation_mwh").isNotNull() & F.col("fuel_consumed_mmbtu").isNotNull())
            .groupBy("plant_id_eia", "report_date", "fuel_type_code_pudl")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    return aggregates.fit_linear(rows, ["fuel_type_code_pudl"], "net_generation_mwh", "fuel_consumed_mmbtu")


def fuel_nearest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly fuel row with the same plant's nearest-in-time record."""
    records = relational.first_per_key(
        _changelog(spark, root).select("plant_id_eia", "report_date", "generator_id", "operational_status_code"),
        ["plant_id_eia", "report_date"], ["generator_id", "operational_status_code"])
    fuel = _fuel(spark, root).select("plant_id_eia", "report_date", "prime_mover_code")
    matched = temporal.asof_join_nearest(fuel, records.select(
        "plant_id_eia", "report_date", "operational_status_code"), "plant_id_eia", "report_date",
        "matched_report_date")
    return matched.select("plant_id_eia", "report_date", "prime_mover_code", "matched_report_date",
                          "operational_status_code")


def allocate_by_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Existing plant capacity and emissions per owner, scaled by ownership share.

    Ownership shares come from the snapshot feed's owner column: a plant
    listed by several snapshot projects is owned by their owners in
    proportion to the listed capacity; a plant no project lists is held
    wholly by its operator (owner null, share 1).
    """
    from gridledger.operators.relational import allocate_by_share
    from gridledger.plans import snapshots
    plants = build_latest_plants(load_history(spark, root), _fuel(spark, root))
    emissions = existing_plant_emissions_mart(spark, root)
    assets = plants.join(emissions.select("plant_id_eia", "co2e_tonnes"), "plant_id_eia", "left")
    owners = snapshots.plant_owner_shares(spark, root)
    return allocate_by_share(assets, owners, "plant_id_eia", "owner", "ownership_share",
                             ["total_capacity_mw", "co2e_tonnes"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what some of
# the jobs above return; the tests compare the jobs with it.

CHECK_KEYS_SQL = """
SELECT plant_id_eia, generator_id, report_date, count(*) AS n
FROM generator_changelog GROUP BY ALL HAVING count(*) > 1
"""

CHECK_REFERENCES_SQL = """
SELECT plant_id_eia, count(*) AS n_rows FROM fuel_monthly f
WHERE plant_id_eia IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM generator_changelog g WHERE g.plant_id_eia = f.plant_id_eia)
GROUP BY plant_id_eia
"""

CHECK_DEPENDENCY_SQL = """
WITH c AS (
  SELECT plant_id_eia, generator_id, count(DISTINCT prime_mover_code) AS prime_mover_code,
         count(DISTINCT energy_source_code_1) AS energy_source_code_1, count(DISTINCT state) AS state
  FROM generator_changelog GROUP BY plant_id_eia, generator_id),
u AS (UNPIVOT c ON prime_mover_code, energy_source_code_1, state INTO NAME attribute VALUE n_values)
SELECT plant_id_eia, generator_id, attribute, CAST(n_values AS BIGINT) AS n_values FROM u WHERE n_values > 1
"""

MERGE_COMBINED_CYCLE_SQL = """
SELECT plant_id_eia, report_date, fuel_type_code_pudl, energy_source_code,
       CASE WHEN prime_mover_code IN ('CA', 'CT') THEN 'CC' ELSE prime_mover_code END AS prime_mover_code,
       sum(net_generation_mwh) AS net_generation_mwh, sum(fuel_consumed_mmbtu) AS fuel_consumed_mmbtu
FROM fuel_monthly GROUP BY ALL
"""

GENERATORS_AS_OF_SQL = """
SELECT plant_id_eia, generator_id, report_date, operational_status_code, capacity_mw
FROM (SELECT DISTINCT ON (plant_id_eia, generator_id, report_date) * FROM generator_changelog)
WHERE report_date < TIMESTAMP '2023-01-01'
QUALIFY row_number() OVER (PARTITION BY plant_id_eia, generator_id ORDER BY report_date DESC) = 1
"""

ROLLING_GENERATION_MEAN_SQL = """
WITH m AS (SELECT plant_id_eia, report_date, sum(net_generation_mwh) AS net_generation_mwh
           FROM fuel_monthly GROUP BY ALL)
SELECT plant_id_eia, report_date, net_generation_mwh,
       CASE WHEN count(*) OVER w = 10 THEN avg(net_generation_mwh) OVER w END AS rolling_mean
FROM m
WINDOW w AS (PARTITION BY plant_id_eia ORDER BY report_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

HEAT_RATE_REGRESSION_SQL = """
WITH r AS (
  SELECT plant_id_eia, report_date, fuel_type_code_pudl, sum(net_generation_mwh) AS x, sum(fuel_consumed_mmbtu) AS y
  FROM fuel_monthly
  WHERE fuel_type_code_pudl IN ('gas', 'coal', 'oil') AND net_generation_mwh IS NOT NULL
    AND fuel_consumed_mmbtu IS NOT NULL
  GROUP BY ALL)
SELECT fuel_type_code_pudl, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
       count(*) AS n
FROM r GROUP BY fuel_type_code_pudl
"""

EXISTING_PLANT_EMISSIONS_SQL = """
WITH m AS (
  SELECT plant_id_eia, report_date, fuel_type_code_pudl,
         CASE WHEN prime_mover_code IN ('CA', 'CT') THEN 'CC' ELSE prime_mover_code END AS pm,
         sum(net_generation_mwh) AS mwh, sum(fuel_consumed_mmbtu) AS mmbtu
  FROM fuel_monthly GROUP BY plant_id_eia, report_date, fuel_type_code_pudl, energy_source_code, pm),
y AS (SELECT year(max(report_date)) AS yr FROM m),
f AS (
  SELECT m.*, CASE fuel_type_code_pudl WHEN 'gas' THEN 0.05306 WHEN 'coal' THEN 0.09552 WHEN 'oil' THEN 0.07396
              ELSE 0.0 END AS factor,
         CASE WHEN fuel_type_code_pudl = 'gas' AND pm = 'CC' THEN 7.604 WHEN fuel_type_code_pudl = 'gas' THEN 11.069
              WHEN fuel_type_code_pudl = 'coal' THEN 9.997 WHEN fuel_type_code_pudl = 'oil' THEN 10.334 END AS hr
  FROM m, y WHERE year(report_date) = y.yr),
t AS (
  SELECT plant_id_eia, coalesce(mmbtu, 0) * factor AS ft, mwh * hr * factor AS gt FROM f)
SELECT plant_id_eia, CAST((SELECT yr FROM y) AS INTEGER) AS report_year,
       coalesce(sum(CASE WHEN ft > 0 THEN ft ELSE greatest(ft, coalesce(gt, ft)) END), 0.0) AS co2e_tonnes
FROM t GROUP BY plant_id_eia
"""

REMAP_GEOGRAPHY_SQL = """
WITH cw(old_code, new_code) AS (VALUES ('51515', '51019'), ('02261', '02063'), ('02261', '02066'))
SELECT plant_id_eia, generator_id, report_date, county_id_fips AS county_id_fips_raw,
       coalesce(cw.new_code, g.county_id_fips) AS county_id_fips
FROM generator_changelog g LEFT JOIN cw ON g.county_id_fips = cw.old_code
"""

GENERATOR_TRANSITION_DATES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (plant_id_eia, generator_id, report_date) * FROM generator_changelog),
s AS (
  SELECT *, CASE operational_status_code WHEN 'P' THEN 1 WHEN 'L' THEN 2 WHEN 'T' THEN 3 WHEN 'U' THEN 4
            WHEN 'V' THEN 5 WHEN 'TS' THEN 6 WHEN 'OA' THEN 7 WHEN 'OP' THEN 7 WHEN 'OS' THEN 7 WHEN 'SB' THEN 7
            WHEN 'RE' THEN 8 WHEN 'IP' THEN 98 WHEN 'OT' THEN 99 END AS code
  FROM d)
SELECT plant_id_eia, generator_id, arg_max(plant_name_eia, report_date) AS plant_name_eia,
  min(report_date) FILTER (WHERE code = 1) AS date_entered_1, min(report_date) FILTER (WHERE code = 2) AS date_entered_2,
  min(report_date) FILTER (WHERE code = 3) AS date_entered_3, min(report_date) FILTER (WHERE code = 4) AS date_entered_4,
  min(report_date) FILTER (WHERE code = 5) AS date_entered_5, min(report_date) FILTER (WHERE code = 6) AS date_entered_6,
  min(report_date) FILTER (WHERE code = 7) AS date_entered_7, min(report_date) FILTER (WHERE code = 8) AS date_entered_8,
  min(report_date) FILTER (WHERE code = 98) AS date_entered_98,
  min(report_date) FILTER (WHERE code = 99) AS date_entered_99,
  max(report_date) AS latest_report_date, (SELECT max(report_date) FROM d) AS table_latest_report_date
FROM s GROUP BY plant_id_eia, generator_id
"""
