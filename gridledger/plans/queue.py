"""Interconnection-queue warehouse and marts.

The raw feed has one row per project and location, repeats, re-filed
duplicates under new ids, and text dates in many forms. The warehouse keeps
one row per real project (``projects``), its locations with equal shares
(``locations``) and its resource capacities (``capacity``). Marts build on
those three tables.

Every job here is a function of ``(spark, root)`` that reads the raw tables
under ``root`` and returns a DataFrame; the ``build_*`` functions are the
DataFrame-to-DataFrame steps they compose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions import vocab
from gridledger.functions.dates import (DAY_ZERO_EPOCHS, day_offset, null_placeholder_years,
                                        parse_date_text, quarter_start)
from gridledger.functions.emissions import proposed_co2e_tonnes
from gridledger.functions.text import poi_token_key, trim_all
from gridledger.operators import places, relational, reshape
from gridledger.session import materialize, report_rows
from gridledger.sources import warehouse
from gridledger.sources.tables import read_table

DATE_COLUMNS = ["queue_date", "proposed_completion_date", "actual_completion_date", "withdrawn_date"]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "queue_raw")


def _gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "place_gazetteer")


# ---------------------------------------------------------------------------
# Column-level jobs over distinct values


def parse_date_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trimmed ``queue_date`` text with its parsed timestamp."""
    raw = _raw(spark, root)
    texts = raw.select(trim_all(F.col("queue_date")).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", parse_date_text("raw").alias("parsed"))


def build_date_offsets(texts: DataFrame, col: str = "raw", target_year: int = 2020) -> DataFrame:
    """Read all-digit texts as day offsets from the epoch that suits the column.

    Both epochs are tried; the one whose mean calendar year lies nearer
    ``target_year`` wins (the earlier epoch, i.e. the later dates, on a tie is
    the spreadsheet epoch). One aggregate row decides for the whole column.
    """
    unix_epoch, sheet_epoch = DAY_ZERO_EPOCHS
    digits = texts.where(F.col(col).rlike(r"^\d+$"))
    as_unix = day_offset(F.col(col), unix_epoch)
    as_sheet = day_offset(F.col(col), sheet_epoch)
    choice = digits.agg(F.avg(F.year(as_unix)).alias("y_unix"), F.avg(F.year(as_sheet)).alias("y_sheet"))
    choice = choice.select(
        (F.abs(F.col("y_sheet") - target_year) <= F.abs(F.col("y_unix") - target_year)).alias("use_sheet"))
    return (relational.with_scalars(digits, choice)
            .select(col, F.when(F.col("use_sheet"), as_sheet).otherwise(as_unix).alias("parsed")))


def parse_date_offsets(spark: SparkSession, root: str) -> DataFrame:
    """All-digit ``queue_date`` texts read as day offsets from the fitting epoch."""
    raw = _raw(spark, root)
    texts = raw.select(trim_all(F.col("queue_date")).alias("raw")).where(F.col("raw").rlike(r"^\d+$")).distinct()
    return build_date_offsets(texts)


def poi_keys(spark: SparkSession, root: str) -> DataFrame:
    """Word-order-independent key of each distinct point-of-interconnection name."""
    raw = _raw(spark, root)
    return (raw.select("point_of_interconnection").where(F.col("point_of_interconnection").isNotNull())
            .distinct().select("point_of_interconnection",
                               poi_token_key(F.col("point_of_interconnection")).alias("poi_key")))


def map_vocabulary(spark: SparkSession, root: str, on_unknown: str = "null") -> DataFrame:
    """Canonical resource of each distinct raw resource label."""
    raw = _raw(spark, root)
    labels = raw.select("canonical_generation_types").distinct()
    return labels.select("canonical_generation_types",
                         vocab.map_vocabulary(F.col("canonical_generation_types"),
                                              on_unknown=on_unknown).alias("resource_clean"))


def lookup_fips(spark: SparkSession, root: str) -> DataFrame:
    """Exact state and county codes of each distinct raw queue location."""
    raw = _raw(spark, root)
    return places.lookup_fips_pairs(raw, _gazetteer(spark, root)).drop("county_long_name")


def resolve_locality(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw queue location resolved to a county where possible."""
    return places.resolve_pairs(_raw(spark, root), _gazetteer(spark, root))


# ---------------------------------------------------------------------------
# Project-level cleaning


def representative_rows(raw: DataFrame) -> DataFrame:
    """One row per ``project_id``: the first by ``ingested_at``, then place text.

    A project's rows agree except in place columns and arrival time, so this
    row carries the project's attributes.
    """
    return relational.first_per_key(raw, ["project_id"],
                                     ["ingested_at", "raw_state_name", "raw_county_name"])


def build_readiness(projects: DataFrame, status: str = "queue_status",
                    ic_status: str = "interconnection_status_fyi") -> DataFrame:
    """Add ``is_actionable`` and ``is_nearly_certain`` (null unless active)."""
    ic = F.lower(trim_all(F.col(ic_status)))
    active = F.col(status) == "active"
    actionable = F.coalesce(ic.isin(*[s.lower() for s in vocab.ACTIONABLE_STATUSES]), F.lit(False))
    certain = F.coalesce(ic.isin(*[s.lower() for s in vocab.NEARLY_CERTAIN_STATUSES]), F.lit(False))
    return projects.withColumns({
        "is_actionable": F.when(active, actionable),
        "is_nearly_certain": F.when(active, certain),
    })


def queue_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Readiness flags of every queue project from its interconnection status."""
    reps = representative_rows(_raw(spark, root))
    reps = reps.withColumn("queue_status", vocab.clean_queue_status(F.col("queue_status")))
    return build_readiness(reps).select("project_id", "queue_status", "is_actionable", "is_nearly_certain")


def build_dedupe(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Drop re-filed copies of one project.

    The key is POI key, capacity, county, state, utility (else market),
    resource label and raw status; null parts compare equal. The survivor has
    the latest proposed completion date, then the highest status rank, then
    the latest queue date (nulls lose), then the smallest id.
    """
    keyed = _dedupe_keyed(raw, resolved)
    best = relational.keep_best_per_key(keyed, DEDUPE_KEY, ["_proposed", "status_rank", "_queued"], ["project_id"])
    return best.select("project_id", "poi_key", "capacity_mw", "power_market",
                       "canonical_generation_types", "status_rank")


#: Columns that identify re-filed copies of one project.
DEDUPE_KEY = ["poi_key", "capacity_mw", "county_key", "state_key", "utility_key",
              "canonical_generation_types", "status_key"]


def _dedupe_keyed(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each project's representative row with its dedupe key parts and tie-breakers."""
    reps = representative_rows(raw)
    geo = (resolved.groupBy("project_id")
           .agg(F.min("county_id_fips").alias("county_key"), F.min("state_id_fips").alias("state_key")))
    return (reps.join(geo, "project_id", "left").select(
        "project_id", "power_market", "canonical_generation_types", "capacity_mw",
        poi_token_key(F.col("point_of_interconnection")).alias("poi_key"),
        "county_key", "state_key",
        F.coalesce(F.col("utility"), F.col("power_market")).alias("utility_key"),
        F.col("queue_status").alias("status_key"),
        vocab.status_rank(F.col("interconnection_status_fyi")).alias("status_rank"),
        parse_date_text("proposed_completion_date").alias("_proposed"),
        parse_date_text("queue_date").alias("_queued")))


def dedupe_keys(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``project_id, dedupe_key``: a 64-bit hash of each project's dedupe key.

    Projects with equal keys hash equally; a rare collision only puts two
    groups together where the hash is used to find related projects.
    """
    keyed = _dedupe_keyed(raw, located_rows(raw, gazetteer))
    return keyed.select("project_id", F.xxhash64(*[F.col(c) for c in DEDUPE_KEY]).alias("dedupe_key"))


def located_rows(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every raw row with its resolved place columns."""
    return places.attach_resolved(raw, gazetteer)


def queue_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per real queue project after dropping re-filed copies."""
    raw = _raw(spark, root)
    resolved = located_rows(raw, _gazetteer(spark, root))
    return build_dedupe(raw, resolved)


def build_projects(raw: DataFrame, survivors: DataFrame) -> DataFrame:
    """Warehouse project rows: cleaned status and market, parsed dates, readiness."""
    reps = representative_rows(raw).join(survivors.select("project_id"), "project_id", "left_semi")
    cleaned = reps.select(
        "project_id",
        vocab.canonical_market(F.col("power_market")).alias("power_market"),
        "utility", "point_of_interconnection",
        vocab.clean_queue_status(F.col("queue_status")).alias("queue_status"),
        "interconnection_status_fyi",
        *[null_placeholder_years(parse_date_text(c)).alias(c) for c in DATE_COLUMNS],
        "capacity_mw", "canonical_generation_types",
        F.col("capacity_by_generation_type_breakdown"))
    return build_readiness(cleaned)


PROJECT_COLUMNS = ["project_id", "power_market", "utility", "point_of_interconnection", "queue_status",
                   "interconnection_status_fyi", *DATE_COLUMNS, "is_actionable", "is_nearly_certain"]


def build_capacity(projects: DataFrame, exclusions: DataFrame | None = None,
                   total_markets: Sequence[str] = ("NYISO",)) -> DataFrame:
    """Resource capacity rows of each project.

    Breakdown items measured in MWh are dropped, each exclusion row
    (``project_id, resource, mw``) removes one matching item, and the rest are
    summed per project and resource. Projects without a breakdown, and all
    projects of ``total_markets``, use their total instead. A malformed or
    MWh-only breakdown gives no row.
    """
    market = vocab.canonical_market(F.col("power_market"))
    use_total = F.col("capacity_by_generation_type_breakdown").isNull() | market.isin(*total_markets)
    totals = projects.where(use_total).select(
        "project_id", vocab.combine_resource(F.col("canonical_generation_types")).alias("resource"),
        F.col("capacity_mw").cast("double").alias("capacity_mw"))
    items = (projects.where(~use_total)
             .select("project_id", F.explode(reshape.breakdown_items(
                 F.col("capacity_by_generation_type_breakdown"))).alias("it"))
             .select("project_id", "it.pos", "it.resource", "it.unit", F.col("it.value").alias("mw"))
             .where(F.col("unit") == "mw"))
    if exclusions is not None:
        items = reshape.remove_one_per_exclusion(
            items, exclusions.select("project_id", "resource", "mw"), ["project_id", "resource", "mw"])
    summed = (items.groupBy("project_id", vocab.combine_resource(F.col("resource")).alias("resource"))
              .agg(F.sum("mw").alias("capacity_mw")))
    return totals.unionByName(summed)


def capacity_breakdown(spark: SparkSession, root: str, exclusions: DataFrame | None = None) -> DataFrame:
    """Resource capacity rows of every queue project id."""
    reps = representative_rows(_raw(spark, root))
    return build_capacity(reps, exclusions)


def build_locations(resolved: DataFrame, survivors: DataFrame) -> DataFrame:
    """Location rows of surviving projects, each with share 1/n of its project."""
    rows = resolved.join(survivors.select("project_id"), "project_id", "left_semi")
    return relational.allocate_equal_shares(rows, "project_id")


class QueueWarehouse:
    """The three queue warehouse tables built from one raw feed."""

    def __init__(self, raw: DataFrame, gazetteer: DataFrame, exclusions: DataFrame | None = None):
        self.raw = raw
        self.gazetteer = gazetteer
        # Place resolution runs once per distinct raw (state, county) pair and
        # the surviving project ids are small; both are checkpointed so the
        # three warehouse tables reuse them instead of re-planning them.
        pairs = materialize(places.resolve_pairs(raw, gazetteer)).select(
            F.col("raw_state_name").alias("_rs"), F.col("raw_county_name").alias("_rc"),
            *[F.col(c).alias(f"_r_{c}") for c in places.RESOLVED_COLUMNS])
        cond = [F.col("raw_state_name").eqNullSafe(F.col("_rs")), F.col("raw_county_name").eqNullSafe(F.col("_rc"))]
        self.resolved = raw.join(pairs, cond, "left").select(
            *raw.columns, *[F.col(f"_r_{c}").alias(c) for c in places.RESOLVED_COLUMNS])
        self.survivors = materialize(build_dedupe(raw, self.resolved))
        self.projects_full = build_projects(raw, self.survivors)
        self.projects = self.projects_full.select(*PROJECT_COLUMNS)
        self.locations = build_locations(self.resolved, self.survivors).select(
            "project_id", "raw_state_name", "raw_county_name", "state_id_fips", "county_id_fips",
            "geocoded_locality_name", "geocoded_locality_type", "geocoded_containing_county", "share")
        self.capacity = build_capacity(self.projects_full, exclusions)

    @classmethod
    def load(cls, spark: SparkSession, root: str, exclusions: DataFrame | None = None) -> "QueueWarehouse":
        return cls(_raw(spark, root), _gazetteer(spark, root), exclusions)

    def first_locations(self) -> DataFrame:
        """Each project's first location row (by arrival, then place text)."""
        rows = self.resolved.join(self.survivors.select("project_id"), "project_id", "left_semi")
        return relational.first_per_key(rows, ["project_id"],
                                        ["ingested_at", "raw_state_name", "raw_county_name"])

    def tables(self) -> dict[str, warehouse.Table]:
        """The tables with what must hold for them, projects before what belongs to them."""
        of_project = {"project_id": ("queue_projects", "project_id")}
        return {
            "queue_projects": warehouse.Table(self.projects, ["project_id"], rules={
                "status_known": F.col("queue_status").isin(*vocab.QUEUE_STATUSES)}),
            "queue_locations": warehouse.Table(self.locations, references=of_project),
            "queue_capacity": warehouse.Table(self.capacity, references=of_project, rules={
                "capacity_not_negative": F.col("capacity_mw") >= 0}),
        }

    def use(self, written: dict[str, DataFrame]) -> "QueueWarehouse":
        """Continue from the written tables."""
        self.projects, self.locations, self.capacity = (
            written[name] for name in ("queue_projects", "queue_locations", "queue_capacity"))
        return self

    def store(self) -> "QueueWarehouse":
        """Write and check the three tables in place of the previous ones, and continue from them."""
        return self.use(warehouse.store(self.tables())[0])


def queue_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Write and check the queue project, location and capacity tables; returns the projects."""
    return QueueWarehouse.load(spark, root).store().projects


def equal_share_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each surviving project's location rows with share 1/n."""
    wh = QueueWarehouse.load(spark, root)
    return wh.locations.select("project_id", "raw_state_name", "raw_county_name", "county_id_fips", "share")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw queue rows cast to the warehouse contract."""
    from gridledger.sources.contracts import QUEUE_CONFORMED, conform
    return conform(_raw(spark, root), QUEUE_CONFORMED)


# ---------------------------------------------------------------------------
# Marts


def _place_names(gazetteer: DataFrame) -> tuple[DataFrame, DataFrame]:
    states = (gazetteer.where(F.col("place_type") == "state")
              .groupBy("state_id_fips").agg(F.min("place_name").alias("state_name")))
    counties = (gazetteer.where(F.col("place_type") == "county")
                .groupBy("county_id_fips").agg(F.min("place_name").alias("county_name")))
    return states, counties


def build_long(wh: QueueWarehouse, active_only: bool = False) -> DataFrame:
    """One row per project, capacity row and location row."""
    projects = wh.projects
    if active_only:
        projects = projects.where(F.col("queue_status") == "active")
    states, counties = _place_names(wh.gazetteer)
    n_gaz = wh.gazetteer.count()
    states = relational.broadcast_if_small(states, n_gaz)
    counties = relational.broadcast_if_small(counties, n_gaz)
    long = (projects.select("project_id", "queue_status", "is_actionable", "is_nearly_certain")
            .join(wh.capacity, "project_id", "inner")
            .join(wh.locations.select("project_id", "state_id_fips", "county_id_fips", "share"),
                  "project_id", "inner"))
    return (long.join(states, "state_id_fips", "left").join(counties, "county_id_fips", "left")
            .select("project_id", "resource", "capacity_mw", "share", "state_id_fips", "county_id_fips",
                    "state_name", "county_name", "queue_status", "is_actionable", "is_nearly_certain"))


def queue_projects_long_mart(spark: SparkSession, root: str, active_only: bool = False) -> DataFrame:
    """Queue projects by resource and location, with share, names and readiness."""
    return warehouse.store_mart("queue_projects_long", build_long(QueueWarehouse.load(spark, root).store(), active_only))


MEASURED_RESOURCES = {"Solar": "solar_mw", "Onshore Wind": "onshore_wind_mw",
                      "Battery Storage": "battery_storage_mw"}


def build_county_clean_capacity(long: DataFrame) -> DataFrame:
    """Active renewable megawatts per county: solar, onshore wind, battery, total.

    Capacity is allocated by location share. Counties with only other
    renewables keep a row of nulls; null counties are dropped.
    """
    renewable = F.col("resource").isNotNull() & ~F.col("resource").isin(*vocab.NON_RENEWABLE_RESOURCES)
    rows = (long.where((F.col("queue_status") == "active") & F.col("county_id_fips").isNotNull() & renewable)
            .select("county_id_fips", "resource", (F.col("capacity_mw") * F.col("share")).alias("mw")))
    sums = [F.sum(F.when(F.col("resource") == r, F.col("mw"))).alias(name)
            for r, name in MEASURED_RESOURCES.items()]
    wide = rows.groupBy("county_id_fips").agg(*sums)
    parts = [F.col(n) for n in MEASURED_RESOURCES.values()]
    total = F.when(F.coalesce(*parts).isNull(), F.lit(None).cast("double")).otherwise(
        sum(F.coalesce(p, F.lit(0.0)) for p in parts))
    return wide.withColumn("total_mw", total)


def county_clean_capacity_mart(spark: SparkSession, root: str) -> DataFrame:
    """Active solar, onshore wind and battery MW in the queue per county."""
    queued = build_long(QueueWarehouse.load(spark, root).store(), active_only=True)
    return warehouse.store_mart("county_clean_capacity", build_county_clean_capacity(queued))


def top_queue_counties(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k counties with the most active proposed clean capacity."""
    mart = county_clean_capacity_mart(spark, root).where(F.col("total_mw").isNotNull())
    top = mart.orderBy(F.col("total_mw").desc(), F.col("county_id_fips").asc()).limit(k)
    w = Window.orderBy(F.col("total_mw").desc(), F.col("county_id_fips").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "county_id_fips", "total_mw")


DEFAULT_BIN_EDGES = (0, 50, 100, 250, 500, 1000, 5000)


def bin_values(df: DataFrame, col: str, edges: Sequence[float], out: str = "n_counties") -> DataFrame:
    """Count rows in right-closed bins ``(e_i, e_i+1]``, empty bins included."""
    edges = [float(e) for e in edges]
    spark = df.sparkSession
    bins = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))],
                                 "bin int, bin_low double, bin_high double")
    idx = None
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        cond = (F.col(col) > lo) & (F.col(col) <= hi)
        idx = F.when(cond, i) if idx is None else idx.when(cond, i)
    counts = df.select(idx.alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias(out))
    return (F.broadcast(bins).join(counts, "bin", "left")
            .select("bin_low", "bin_high", F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out)))


def capacity_bins(spark: SparkSession, root: str, edges: Sequence[float] = DEFAULT_BIN_EDGES) -> DataFrame:
    """Counties per right-closed bin of active clean capacity."""
    return bin_values(county_clean_capacity_mart(spark, root), "total_mw", edges)


def large_projects_above_quantile(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    """Projects whose raw total capacity lies strictly above the q-quantile."""
    from gridledger.operators.aggregates import filter_above_quantile
    projects = QueueWarehouse.load(spark, root).projects_full.where(F.col("capacity_mw").isNotNull())
    return filter_above_quantile(projects.select("project_id", "capacity_mw"), "capacity_mw", q)


def impute_capacity_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing or zero project capacity replaced by the median of its resource."""
    from gridledger.operators.aggregates import impute_median
    projects = QueueWarehouse.load(spark, root).projects_full
    return impute_median(projects.select("project_id", "canonical_generation_types", "capacity_mw"),
                         "capacity_mw", "canonical_generation_types").select("project_id", "capacity_mw", "imputed")


def string_agg_counties(spark: SparkSession, root: str, sep: str = ", ") -> DataFrame:
    """Sorted distinct county codes of each queue project as one text."""
    raw = _raw(spark, root)
    resolved = located_rows(raw, _gazetteer(spark, root))
    pairs = resolved.select("project_id", "county_id_fips").distinct()
    return pairs.groupBy("project_id").agg(
        F.array_join(F.sort_array(F.collect_list("county_id_fips")), sep).alias("counties")).select(
        "project_id", F.nullif(F.col("counties"), F.lit("")).alias("counties"))


def sequential_project_ids(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """Gap-free integer ids for warehouse projects in project_id order."""
    projects = QueueWarehouse.load(spark, root).projects.select("project_id")
    return relational.assign_sequential_ids(projects, "project_id", offset).select("project_id", "seq_id")


def queue_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per market: modal state and total, actionable and nearly-certain MW and counts."""
    wh = QueueWarehouse.load(spark, root)
    active = wh.projects.where(F.col("queue_status") == "active")
    mw = wh.capacity.groupBy("project_id").agg(F.sum("capacity_mw").alias("mw"))
    first = wh.first_locations().select("project_id", "state_id_fips")
    rows = active.join(mw, "project_id", "left").join(first, "project_id", "left")
    m = F.coalesce(F.col("mw"), F.lit(0.0))
    return rows.groupBy("power_market").agg(
        F.mode("state_id_fips", deterministic=True).alias("modal_state"),
        F.count(F.lit(1)).alias("n_projects"),
        F.sum(m).alias("total_mw"),
        F.count_if(F.col("is_actionable")).alias("n_actionable"),
        F.sum(F.when(F.col("is_actionable"), m).otherwise(0.0)).alias("actionable_mw"),
        F.count_if(F.col("is_nearly_certain")).alias("n_certain"),
        F.sum(F.when(F.col("is_nearly_certain"), m).otherwise(0.0)).alias("certain_mw"))


def proposed_co2e(spark: SparkSession, root: str) -> DataFrame:
    """Annual CO2 tonnes of each proposed fossil capacity row."""
    cap = capacity_breakdown(spark, root)
    return cap.select("project_id", "resource", "capacity_mw",
                      proposed_co2e_tonnes(F.col("resource"), F.col("capacity_mw")).alias("co2e_tonnes"))


# ---------------------------------------------------------------------------
# Project history: lifecycle spells, stocks and flows


def build_lifecycle(projects: DataFrame) -> DataFrame:
    """Status spells from entry, withdrawal and completion dates.

    Active and suspended projects are ``new`` from their queue date, open.
    Withdrawn projects are ``new`` until withdrawal, then ``withdrawn``;
    operational ones ``new`` until completion (else proposed completion), then
    ``operational``. Spells without a start date are dropped.
    """
    status = F.col("queue_status")
    done = F.coalesce(F.col("actual_completion_date"), F.col("proposed_completion_date"))
    new_end = (F.when(status == "withdrawn", F.col("withdrawn_date"))
               .when(status == "operational", done))
    spell = "struct<status:string,effective_date:timestamp_ntz,end_date:timestamp_ntz>"
    spells = F.array(
        F.struct(F.lit("new").alias("status"), F.col("queue_date").alias("effective_date"),
                 new_end.alias("end_date")),
        F.when(status == "withdrawn", F.struct(F.lit("withdrawn"), F.col("withdrawn_date"),
                                               F.lit(None).cast("timestamp_ntz"))).cast(spell),
        F.when(status == "operational", F.struct(F.lit("operational"), done,
                                                 F.lit(None).cast("timestamp_ntz"))).cast(spell))
    kept = F.filter(spells, lambda s: s.isNotNull() & s["effective_date"].isNotNull())
    return (projects.where(status.isin("active", "suspended", "withdrawn", "operational"))
            .select("project_id", F.inline(kept)))


def queue_lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    """Status spells of each warehouse queue project."""
    return build_lifecycle(QueueWarehouse.load(spark, root).projects)


def _history_inputs(wh: QueueWarehouse) -> tuple[DataFrame, DataFrame]:
    events = build_lifecycle(wh.projects)
    cap = wh.capacity.select("project_id", "capacity_mw",
                             vocab.resource_class(F.col("resource")).alias("resource_class"))
    first = wh.first_locations().select("project_id", "state_id_fips")
    return events.join(first, "project_id", "left"), cap


def build_active_totals(events: DataFrame, capacity: DataFrame) -> DataFrame:
    """Count and MW of ``new`` spells open at each quarter end.

    Each spell is expanded to the quarter ends it holds (bounded by the
    table's date range), so no range join over all spells and periods.
    """
    bounds = events.agg(F.greatest(F.max("effective_date"), F.max("end_date")).cast("date").alias("last"))
    new = relational.with_scalars(events.where(F.col("status") == "new"), bounds)
    first_q = quarter_start(F.col("effective_date"))
    last_q = F.trunc(F.col("last"), "quarter")
    quarters = F.when(first_q <= last_q, F.sequence(first_q, last_q, F.expr("INTERVAL 3 MONTHS")))
    expanded = new.select("project_id", "state_id_fips", "end_date", "last",
                          F.explode(quarters).alias("qs"))
    period_end = F.last_day(F.add_months(F.col("qs"), 2))
    held = (expanded.select("project_id", "state_id_fips", "end_date", "last", period_end.alias("period_end"))
            .where((F.col("period_end") <= F.col("last"))
                   & (F.col("end_date").isNull() | (F.col("end_date") > F.col("period_end").cast("timestamp_ntz")))))
    return (held.join(capacity, "project_id", "inner")
            .groupBy("state_id_fips", "period_end", "resource_class")
            .agg(F.count(F.lit(1)).alias("n_projects"), F.sum("capacity_mw").alias("capacity_mw")))


def queue_active_totals(spark: SparkSession, root: str) -> DataFrame:
    """Projects and MW still in the queue at each quarter end by state and class."""
    events, cap = _history_inputs(QueueWarehouse.load(spark, root))
    return build_active_totals(events, cap)


BALANCE = ["entered_mw", "withdrawn_mw", "completed_mw", "closing_mw"]


def build_queue_balance(projects: DataFrame, capacity: DataFrame, locations: DataFrame) -> DataFrame:
    """Megawatts per county, resource class and year: in the queue before it, entering, withdrawn,
    completed, and in the queue at its end.

    Closing megawatts are counted from the spells that are open at the end of the year, not from the
    flows, so that a spell counted wrongly shows as a balance that does not add up. Years run from the
    first entry of a county and class to the last in which any spell begins or ends.
    """
    spells = (build_lifecycle(projects).where(F.col("status") == "new").drop("status")
              .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("effective_date")))
              .select("project_id", F.year("effective_date").alias("begins"), F.year("end_date").alias("ends")))
    last = spells.agg(F.greatest(F.max("begins"), F.max("ends")).alias("last"))
    parts = (capacity.join(locations.select("project_id", "county_id_fips", "share"), "project_id")
             .select("project_id", "county_id_fips", vocab.resource_class(F.col("resource")).alias("resource_class"),
                     (F.col("capacity_mw") * F.col("share")).alias("mw"))
             .where(F.col("mw").isNotNull() & F.col("county_id_fips").isNotNull()))
    rows = (relational.with_scalars(spells, last).join(projects.select("project_id", "queue_status"), "project_id")
            .join(parts, "project_id"))
    place = ["county_id_fips", "resource_class"]

    def measure(year: Column, name: str | None, source: DataFrame = rows) -> DataFrame:
        return source.select(*place, year.cast("long").alias("year"),
                             *[(F.col("mw") if c == name else F.lit(0.0)).alias(c) for c in BALANCE])

    until = F.coalesce(F.col("ends") - 1, F.col("last"))
    held = F.explode(F.when(F.col("begins") <= until, F.sequence("begins", until))).alias("at")
    years = (rows.groupBy(*place).agg(F.min("begins").alias("first"), F.max("last").alias("last"))
             .select(*place, F.explode(F.sequence("first", "last")).alias("at")))
    flows = (measure(F.col("begins"), "entered_mw")
             .unionByName(measure(F.col("ends"), "withdrawn_mw", rows.where("queue_status = 'withdrawn' and ends is not null")))
             .unionByName(measure(F.col("ends"), "completed_mw", rows.where("queue_status = 'operational' and ends is not null")))
             .unionByName(measure(F.col("at"), "closing_mw", rows.select(*place, "mw", held)))
             .unionByName(measure(F.col("at"), None, years)))
    sums = flows.groupBy(*place, "year").agg(*[F.sum(c).alias(c) for c in BALANCE])
    before = F.lag("closing_mw", 1, 0.0).over(Window.partitionBy(*place).orderBy("year"))
    return sums.select(*place, "year", before.alias("opening_mw"), *BALANCE)


def county_queue_balance(spark: SparkSession, root: str) -> DataFrame:
    """Yearly queue balance per county and resource class. A balance that does not add up fails the run."""
    wh = QueueWarehouse.load(spark, root).store()
    off = F.expr("opening_mw + entered_mw - withdrawn_mw - completed_mw - closing_mw")
    balance = warehouse.Table(build_queue_balance(wh.projects, wh.capacity, wh.locations),
                              rules={"adds_up": F.abs(off) < 0.001})
    return warehouse.store({"county_queue_balance": balance})[0]["county_queue_balance"]


FLOW_STATUSES = ["new", "withdrawn", "operational"]


def build_status_flows(events: DataFrame, capacity: DataFrame) -> DataFrame:
    """Count and MW entering each status per state, quarter and class, zero-filled."""
    flows = (events.join(capacity, "project_id", "inner")
             .select("state_id_fips", quarter_start(F.col("effective_date")).alias("quarter_start"),
                     "status", "resource_class", "capacity_mw")
             .groupBy("state_id_fips", "quarter_start", "status", "resource_class")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("capacity_mw").alias("capacity_mw")))
    # The grid of all combinations is built from the distinct values of each
    # dimension (states, quarters, classes): small domains, not fact rows.
    dims = flows.agg(F.collect_set(F.coalesce(F.col("state_id_fips"), F.lit("\u0000"))).alias("states"),
                     F.collect_set("resource_class").alias("classes"),
                     F.min("quarter_start").alias("q0"), F.max("quarter_start").alias("q1"))
    grid = (dims.select(F.explode("states").alias("state_id_fips"), "classes", "q0", "q1")
            .select(F.nullif(F.col("state_id_fips"), F.lit("\u0000")).alias("state_id_fips"),
                    F.explode("classes").alias("resource_class"), "q0", "q1")
            .select("state_id_fips", "resource_class",
                    F.explode(F.sequence("q0", "q1", F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start"))
            .select("*", F.explode(F.array(*[F.lit(s) for s in FLOW_STATUSES])).alias("status")))
    keys = ["state_id_fips", "quarter_start", "status", "resource_class"]
    g, f = grid.alias("g"), flows.alias("f")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return g.join(f, cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys],
        F.coalesce(F.col("f.n"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("f.n").isNull(), F.lit(0.0)).otherwise(F.col("f.capacity_mw")).alias("capacity_mw"))


def queue_status_flows(spark: SparkSession, root: str) -> DataFrame:
    """Projects and MW entering each status per state, quarter and class."""
    events, cap = _history_inputs(QueueWarehouse.load(spark, root))
    return build_status_flows(events, cap)


def quarter_labels(after: str, before: str) -> list[str]:
    """``YYYY-MM`` labels of quarter starts strictly between two dates."""
    import datetime as dt
    lo, hi = dt.date.fromisoformat(after), dt.date.fromisoformat(before)
    d = dt.date(lo.year, 1 + 3 * ((lo.month - 1) // 3), 1)
    out = []
    while d < hi:
        if lo < d:
            out.append(d.strftime("%Y-%m"))
        m = d.month + 3
        d = dt.date(d.year + (m - 1) // 12, (m - 1) % 12 + 1, 1)
    return out


def queue_flows_wide(spark: SparkSession, root: str, status: str = "new", resource_class: str = "clean",
                     metric: str = "capacity_mw", after: str = "2015-12-31",
                     before: str = "2025-01-01") -> DataFrame:
    """One flow measure per state with a ``YYYY-MM`` column per quarter.

    Quarters strictly between ``after`` and ``before`` become columns
    (declared pivot values); missing cells are 0.
    """
    flows = queue_status_flows(spark, root).where(
        (F.col("status") == status) & (F.col("resource_class") == resource_class))
    labels = quarter_labels(after, before)
    flows = flows.withColumn("label", F.date_format("quarter_start", "yyyy-MM"))
    wide = flows.groupBy("state_id_fips").pivot("label", labels).agg(F.sum(metric))
    return wide.fillna(0, subset=labels)


def build_projects_wide(long: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project rows with two generation slots, summed storage and two county slots.

    Returns ``(wide, overflow)``: projects needing a third slot go to
    ``overflow`` (project_id, kind, n) instead of ``wide``.

    One ``groupBy`` per project collects its distinct generation rows
    (largest capacity first, then resource name; null capacities last), its
    distinct storage rows and its distinct counties as sorted arrays, and
    the slots are read by position. A project holds a handful of resources
    and counties, so the arrays stay small; no join is needed.
    """
    storage = F.coalesce(F.col("resource") == "Battery Storage", F.lit(False))
    filled = F.col("resource").isNotNull() | F.col("capacity_mw").isNotNull()
    gen_item = F.when(~storage & filled, F.struct(F.col("capacity_mw").isNull().alias("_null_mw"),
                                         (-F.col("capacity_mw")).alias("_neg_mw"),
                                         F.col("resource").alias("resource"),
                                         F.col("capacity_mw").alias("capacity_mw")))
    store_item = F.when(storage, F.struct(F.col("resource").alias("resource"), F.col("capacity_mw").alias("mw")))
    g = long.groupBy("project_id").agg(
        F.sort_array(F.collect_set(gen_item)).alias("_gen"),
        F.collect_set(store_item).alias("_store"),
        F.sort_array(F.collect_set("county_id_fips")).alias("_cty"))
    known = F.filter(F.col("_store"), lambda x: x["mw"].isNotNull())
    storage_mw = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x["mw"]))
    wide = materialize(g.select(
        "project_id",
        *[F.get(F.col("_gen"), i)[c].alias(f"{c}_{i + 1}") for i in (0, 1) for c in ("resource", "capacity_mw")],
        storage_mw.alias("storage_mw"),
        *[F.get(F.col("_cty"), i).alias(f"county_id_fips_{i + 1}") for i in (0, 1)],
        F.size("_gen").alias("n_gen"), F.size("_cty").alias("n_cty")))
    too_many = (F.col("n_gen") > 2) | (F.col("n_cty") > 2)
    overflow = wide.where(too_many).select(
        "project_id", F.when(F.col("n_gen") > 0, F.col("n_gen")).alias("n_generation_slots"),
        F.when(F.col("n_cty") > 0, F.col("n_cty")).alias("n_county_slots"))
    out = wide.where(~too_many).select(
        "project_id", "resource_1", "capacity_mw_1", "resource_2", "capacity_mw_2", "storage_mw",
        "county_id_fips_1", "county_id_fips_2")
    return out, overflow


def queue_projects_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per queue project with generation, storage and county slots. Projects that
    need a third slot are written to a table of their own, which a warning names."""
    wide, overflow = build_projects_wide(build_long(QueueWarehouse.load(spark, root)))
    report_rows(overflow, "projects need a third slot")
    return wide


def queue_projects_wide_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Projects that would need a third generation or county slot."""
    _, overflow = build_projects_wide(build_long(QueueWarehouse.load(spark, root)))
    return overflow


# ---------------------------------------------------------------------------
# Feed checks


def check_rates(spark: SparkSession, root: str, max_null_rate: float = 0.1,
                min_match_rate: float = 0.8) -> DataFrame:
    """Null rates of key columns and the county match rate, against limits."""
    from gridledger.operators.quality import rate_checks
    raw = _raw(spark, root)
    resolved = located_rows(raw, _gazetteer(spark, root))
    rules = [
        ("null_rate_raw_county_name", F.col("raw_county_name").isNull(), max_null_rate, "max"),
        ("null_rate_queue_status", F.col("queue_status").isNull(), max_null_rate, "max"),
        ("null_rate_capacity_mw", F.col("capacity_mw").isNull(), max_null_rate, "max"),
        ("county_match_rate", F.col("county_id_fips").isNotNull(), min_match_rate, "min"),
    ]
    return rate_checks(resolved, rules)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null rate, distinct count and all-nines rate of every queue feed column."""
    from gridledger.operators.quality import profile
    return profile(_raw(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what some of
# the jobs above return; the tests compare the jobs with it.

POI_KEYS_SQL = r"""
WITH d AS (SELECT DISTINCT point_of_interconnection AS p FROM queue_raw WHERE point_of_interconnection IS NOT NULL),
c AS (
  SELECT p, replace(replace(replace(replace(replace(lower(p), '-', ' '), 'substation', ''), 'kv', ''), 'tbd', ''),
                    ' at ', '') AS s
  FROM d)
SELECT p AS point_of_interconnection,
       nullif(array_to_string(list_sort(list_filter(string_split_regex(s, '\s+'), lambda w: w <> '')), ' '), '')
         AS poi_key
FROM c
"""

QUEUE_READINESS_SQL = r"""
WITH r AS (
  SELECT project_id,
         arg_min(queue_status, (ingested_at, raw_state_name, raw_county_name)) AS qs,
         arg_min(interconnection_status_fyi, (ingested_at, raw_state_name, raw_county_name)) AS ic
  FROM queue_raw GROUP BY project_id),
s AS (
  SELECT project_id, coalesce(lower(regexp_replace(qs, '^\s+|\s+$', '', 'g')), 'withdrawn') AS queue_status,
         lower(regexp_replace(ic, '^\s+|\s+$', '', 'g')) AS ic
  FROM r)
SELECT project_id, queue_status,
       CASE WHEN queue_status = 'active'
            THEN coalesce(ic IN ('facility study', 'system impact study', 'phase 4 study', 'ia pending'), false)
       END AS is_actionable,
       CASE WHEN queue_status = 'active'
            THEN coalesce(ic IN ('construction', 'ia executed', 'operational'), false)
       END AS is_nearly_certain
FROM s
"""

MAP_VOCABULARY_SQL = r"""
SELECT canonical_generation_types,
  CASE
    WHEN canonical_generation_types IS NULL THEN 'Unknown'
    WHEN canonical_generation_types = 'Battery + Solar' THEN 'Solar'
    WHEN canonical_generation_types = 'Solar + Wind' THEN 'Onshore Wind'
    WHEN canonical_generation_types IN ('Solar', 'Onshore Wind', 'Offshore Wind', 'Battery Storage',
         'Natural Gas', 'Hydro', 'Nuclear', 'Geothermal', 'Coal', 'Oil', 'Unknown')
      THEN canonical_generation_types
  END AS resource_clean
FROM (SELECT DISTINCT canonical_generation_types FROM queue_raw)
"""

PARSE_DATE_OFFSETS_SQL = r"""
WITH d AS (
  SELECT DISTINCT regexp_replace(queue_date, '^\s+|\s+$', '', 'g') AS raw FROM queue_raw
  WHERE regexp_matches(regexp_replace(queue_date, '^\s+|\s+$', '', 'g'), '^\d+$')),
n AS (SELECT raw, CASE WHEN length(raw) <= 8 THEN CAST(raw AS INTEGER) END AS k FROM d),
v AS (SELECT raw, DATE '1970-01-01' + k AS a, DATE '1899-12-30' + k AS b FROM n),
choice AS (SELECT abs(avg(year(b)) - 2020) <= abs(avg(year(a)) - 2020) AS use_sheet FROM v)
SELECT raw, CAST(CASE WHEN use_sheet THEN b ELSE a END AS TIMESTAMP) AS parsed FROM v, choice
"""

PROFILE_COLUMNS_SQL = r"""
WITH t AS (
  SELECT project_id, power_market, utility, point_of_interconnection, queue_status, interconnection_status_fyi,
         queue_date, proposed_completion_date, actual_completion_date, withdrawn_date, canonical_generation_types,
         capacity_by_generation_type_breakdown, CAST(capacity_mw AS VARCHAR) AS capacity_mw, raw_state_name,
         raw_county_name, developer, CAST(ingested_at AS VARCHAR) AS ingested_at
  FROM queue_raw),
u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN (
  project_id, power_market, utility, point_of_interconnection, queue_status, interconnection_status_fyi,
  queue_date, proposed_completion_date, actual_completion_date, withdrawn_date, canonical_generation_types,
  capacity_by_generation_type_breakdown, capacity_mw, raw_state_name, raw_county_name, developer, ingested_at)))
SELECT column_name,
       count_if(value IS NULL) / count(*) AS null_rate,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct,
       count_if(regexp_matches(value, '^9{2,}$')) / count(*) AS nines_rate
FROM u GROUP BY column_name
"""
