"""Project snapshot feed: stable keys, current projects, change log and
release-to-release comparisons.

The feed is a series of full copies of a project list, each dated by its
file name. Projects have no id, so a content key (MD5 of the identifying
fields) names them; a version is kept whenever a project's attributes differ
from its previous snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions import text as T
from gridledger.functions.text import first_of_multivalue, stable_id, trim_all
from gridledger.operators import places, quality, relational, spatial, temporal
from gridledger.session import materialize, report_rows
from gridledger.sources import warehouse
from gridledger.sources.tables import read_table

ID_PARTS = ["ProjectName", "PhaseName", "PhaseType", "MW_Total_Capacity", "States", "Counties"]
RAW_COLUMNS = ["ProjectName", "PhaseName", "PhaseType", "Status", "MW_Total_Capacity", "MW_Decommissioned",
               "States", "Counties", "Latitude", "Longitude", "EIAPlantCode", "Owner"]
#: Statuses of projects still in development; such a project may not drop
#: out of a newer release silently.
ACTIVE_STATUSES = ["Announced", "Advanced Development", "Under Construction"]
OFFSHORE_PHASE = "Offshore Wind"
DATE_IN_NAME = r"(\d{4})_(\d{2})_(\d{2})"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "project_snapshots")


def snapshot_date(source_file) -> "F.Column":
    """Midnight of the ``YYYY_MM_DD`` date in a file name; a name without one
    fails the job."""
    y = F.regexp_extract(source_file, DATE_IN_NAME, 1)
    m = F.regexp_extract(source_file, DATE_IN_NAME, 2)
    d = F.regexp_extract(source_file, DATE_IN_NAME, 3)
    ts = F.try_make_timestamp_ntz(y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("snapshot file name without a date: "),
                               F.coalesce(source_file, F.lit("null")))).cast("timestamp_ntz"))


def build_dated(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("report_date", snapshot_date(F.col("source_file")))


def scan_dated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with its snapshot date from the file name."""
    return build_dated(_snapshots(spark, root)).select(
        "source_file", "report_date", "ProjectName", "Status", "MW_Total_Capacity")


def project_id_column() -> "F.Column":
    return stable_id(*[T.format_fixed(F.col(c)) if c == "MW_Total_Capacity" else F.col(c) for c in ID_PARTS])


def stable_project_id(spark: SparkSession, root: str) -> DataFrame:
    """The content key of every distinct identifying tuple; a collision fails."""
    tuples = _snapshots(spark, root).select(*ID_PARTS).distinct().withColumn("proj_id", project_id_column())
    return assert_unique_ids(tuples)


def assert_unique_ids(tuples: DataFrame) -> DataFrame:
    """Fail when two different identifying tuples share one id."""
    norm = [F.lower(trim_all(F.coalesce(F.col(c).cast("string"), F.lit("")))) if c != "MW_Total_Capacity"
            else T.format_fixed(F.col(c)) for c in ID_PARTS]
    n = F.size(F.collect_set(F.concat_ws("\u0001", *norm)).over(Window.partitionBy("proj_id")))
    return tuples.withColumn("_n", n).withColumn(
        "proj_id", F.when(F.col("_n") == 1, F.col("proj_id")).otherwise(
            F.raise_error(F.concat(F.lit("project id collision: "), F.col("proj_id").cast("string"))).cast("long"))
    ).drop("_n")


def keyed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Dated rows with ``proj_id``; repeats within one date collapse to the
    first by the remaining columns."""
    dated = build_dated(snapshots).withColumn("proj_id", project_id_column())
    return relational.first_per_key(dated, ["proj_id", "report_date"], ["source_file", *RAW_COLUMNS])


def build_changelog(snapshots: DataFrame) -> DataFrame:
    keyed = keyed_snapshots(snapshots)
    return temporal.snapshot_changelog(keyed, "proj_id", "report_date", ignore=["source_file"])


def snapshot_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each snapshot project."""
    return build_changelog(_snapshots(spark, root)).select(
        "proj_id", "report_date", "valid_until_date", "Status", "MW_Total_Capacity")


def build_latest(snapshots: DataFrame) -> DataFrame:
    return temporal.latest_snapshot(keyed_snapshots(snapshots), "report_date")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the table-wide latest snapshot, one per project id."""
    return build_latest(_snapshots(spark, root)).select(
        "proj_id", "report_date", "ProjectName", "Status", "MW_Total_Capacity")


def first_of_multivalue_fields(spark: SparkSession, root: str) -> DataFrame:
    """First item of the multi-valued state, county and plant-code fields."""
    d = _snapshots(spark, root).select("States", "Counties", "EIAPlantCode").distinct()
    return d.select("States", "Counties", "EIAPlantCode",
                    first_of_multivalue(F.col("States")).alias("first_state"),
                    first_of_multivalue(F.col("Counties")).alias("first_county"),
                    first_of_multivalue(F.col("EIAPlantCode")).alias("first_plant_code"))


def snapshot_plant_links(spark: SparkSession, root: str) -> DataFrame:
    """One link per current snapshot project and listed plant code."""
    from gridledger.operators.reshape import explode_links
    latest = build_latest(_snapshots(spark, root))
    return explode_links(latest, "proj_id", "EIAPlantCode", "plant_code", ";")


def point_in_county(spark: SparkSession, root: str) -> DataFrame:
    """County strictly containing each distinct snapshot coordinate pair."""
    pts = (_snapshots(spark, root).select("Latitude", "Longitude")
           .where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).distinct())
    shapes = read_table(spark, root, "county_shapes")
    return spatial.point_in_polygon(pts, shapes, "Longitude", "Latitude", "county_id_fips",
                                    polygon_rows=shapes.count()).select("Latitude", "Longitude", "county_id_fips")


def build_reconciled(latest: DataFrame, gazetteer: DataFrame, shapes: DataFrame) -> DataFrame:
    """One county per project from its names and coordinates.

    A single listed county name that resolves wins; else the county whose
    polygon contains the coordinates; else the first of several names. A
    blank county list gives no name match. Coordinates outside every county
    are nulled unless the project is offshore.

    Projects and their resolved names are each used several times, so they are
    written once; otherwise every use copies the whole plan before it.
    """
    names = F.filter(F.transform(F.split(F.col("Counties"), ";"), trim_all), lambda s: s != "")
    rows = materialize(latest.select("proj_id", "PhaseType", "States", "Counties",
                                     F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"),
                                     first_of_multivalue(F.col("States")).alias("first_state"),
                                     F.get(names, 0).alias("first_county"), F.size(names).alias("n_names")))
    resolved = materialize(places.resolve_pairs(rows, gazetteer, "first_state", "first_county"))
    by_name = rows.join(resolved, [rows["first_state"].eqNullSafe(resolved["first_state"]),
                                   rows["first_county"].eqNullSafe(resolved["first_county"])], "left").select(
        rows["*"], resolved["county_id_fips"].alias("name_county"))
    by_point = spatial.point_in_polygon(by_name, shapes, "longitude", "latitude", "county_id_fips",
                                        polygon_rows=shapes.count()).withColumnRenamed("county_id_fips", "poly_county")
    single = F.when(F.col("n_names") == 1, F.col("name_county"))
    several = F.when(F.col("n_names") > 1, F.col("name_county"))
    county = F.coalesce(single, F.col("poly_county"), several)
    keep_xy = F.col("poly_county").isNotNull() | (F.col("PhaseType") == OFFSHORE_PHASE)
    return by_point.select("proj_id", county.alias("county_id_fips"),
                           F.when(keep_xy, F.col("latitude")).alias("latitude"),
                           F.when(keep_xy, F.col("longitude")).alias("longitude"),
                           "first_state")


def reconcile_location(spark: SparkSession, root: str) -> DataFrame:
    """One county per current snapshot project."""
    latest = build_latest(_snapshots(spark, root))
    return build_reconciled(latest, read_table(spark, root, "place_gazetteer"),
                            read_table(spark, root, "county_shapes")).select(
        "proj_id", "county_id_fips", "latitude", "longitude")


def build_current_projects(latest: DataFrame, gazetteer: DataFrame, shapes: DataFrame) -> DataFrame:
    rec = build_reconciled(latest, gazetteer, shapes)
    states = places.state_keys(gazetteer)
    j = (latest.join(rec, "proj_id", "left")
         .join(F.broadcast(states), F.lower(trim_all(F.col("first_state"))) == F.col("state_key"), "left"))
    cap = F.when(F.col("Status") == "Decommissioned", F.col("MW_Decommissioned")).otherwise(F.col("MW_Total_Capacity"))
    return j.select("proj_id", trim_all(F.col("ProjectName")).alias("project_name"),
                    trim_all(F.col("Status")).alias("status"), cap.alias("capacity_mw"), "county_id_fips",
                    F.coalesce(F.substring("county_id_fips", 1, 2), F.col("state_id_fips")).alias("state_id_fips"),
                    (F.col("PhaseType") == OFFSHORE_PHASE).alias("is_offshore"))


def project_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Write and check the current snapshot projects and their change log; returns the projects."""
    stored, _ = warehouse.store(project_tables(_snapshots(spark, root), read_table(spark, root, "place_gazetteer"),
                                               read_table(spark, root, "county_shapes")))
    return stored["snapshot_projects"].drop("is_offshore")


def project_tables(snaps: DataFrame, gazetteer: DataFrame, shapes: DataFrame) -> dict[str, warehouse.Table]:
    """Current projects and change log of the snapshots, with what must hold for them."""
    return {
        "snapshot_projects": warehouse.Table(
            build_current_projects(build_latest(snaps), gazetteer, shapes), ["proj_id"],
            rules={"capacity_not_negative": F.col("capacity_mw") >= 0}),
        "snapshot_changelog": warehouse.Table(build_changelog(snaps)),
    }


# ---------------------------------------------------------------------------
# Release comparison


def two_latest(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(older, newer) rows of the two latest snapshot dates."""
    dated = build_dated(snapshots)
    dates = dated.select("report_date").distinct()
    top = dates.orderBy(F.col("report_date").desc()).limit(2)
    bounds = top.agg(F.min("report_date").alias("_old"), F.max("report_date").alias("_new"))
    j = relational.with_scalars(dated, bounds)
    old = j.where(F.col("report_date") == F.col("_old")).drop("_old", "_new")
    new = j.where(F.col("report_date") == F.col("_new")).drop("_old", "_new")
    return old, new


def reconcile_totals(spark: SparkSession, root: str, tolerance: float = 0.1) -> DataFrame:
    """Relative change in capacity by first state between the two latest releases."""
    old, new = two_latest(_snapshots(spark, root))
    st = first_of_multivalue(F.col("States")).alias("state")
    return quality.relative_change(old.select(st, "MW_Total_Capacity"), new.select(st, "MW_Total_Capacity"),
                                   ["state"], "MW_Total_Capacity", tolerance)


def category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change in each status count between the two latest releases."""
    old, new = two_latest(_snapshots(spark, root))
    return quality.category_drift(old, new, "Status", "status")


def compare_key_sets(spark: SparkSession, root: str) -> DataFrame:
    """Project ids in both, only the older or only the newer release."""
    old, new = two_latest(_snapshots(spark, root))
    pid = project_id_column().alias("proj_id")
    return relational.compare_key_sets(old.select(pid), new.select(pid), "proj_id")


DIFF_COLUMNS = [c for c in RAW_COLUMNS if c != "PhaseName"]


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Projects only in one of the two latest releases, and differing cells."""
    old, new = two_latest(_snapshots(spark, root))

    def keyed(df):
        k = df.withColumns({"project_key": F.lower(trim_all(F.col("ProjectName"))),
                            "phase_name": F.col("PhaseName")})
        return relational.first_per_key(k, ["project_key", "phase_name"], RAW_COLUMNS)

    return quality.diff_tables(keyed(old), keyed(new), ["project_key", "phase_name"], DIFF_COLUMNS)


def union_prefer_new_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The newest release plus older projects no longer listed. Those among them that should
    still be active are written to a table of their own, which a warning names."""
    out, violations = build_union_prefer_new(_snapshots(spark, root))
    report_rows(violations, "active projects are missing from the newest release")
    return out


def build_union_prefer_new(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(rows, violations)``; violations are old-only active projects."""
    old, new = two_latest(snapshots)

    def keyed(df):
        k = df.withColumn("proj_id", project_id_column())
        return relational.first_per_key(k, ["proj_id"], RAW_COLUMNS).select("proj_id", "Status")

    rows = relational.union_prefer_new(keyed(new), keyed(old), "proj_id")
    violations = rows.where(F.col("from_old") & F.col("Status").isin(*ACTIVE_STATUSES))
    return rows, violations


def union_prefer_new_violations(spark: SparkSession, root: str) -> DataFrame:
    """Old-only projects that are still in development (should not vanish)."""
    _, bad = build_union_prefer_new(_snapshots(spark, root))
    return bad


def plant_owner_shares(spark: SparkSession, root: str) -> DataFrame:
    """Ownership share of each plant by owner, from current snapshot projects
    that list the plant: each owner's listed capacity over the plant's total."""
    latest = build_latest(_snapshots(spark, root))
    links = (latest.select("proj_id", "Owner", "MW_Total_Capacity",
                           F.explode(T.split_items(F.col("EIAPlantCode"), ";")).alias("plant_code"))
             .where(F.col("plant_code").rlike(r"^\d+$"))
             .select(F.col("plant_code").cast("long").alias("plant_id_eia"), F.col("Owner").alias("owner"),
                     "MW_Total_Capacity"))
    per_owner = links.groupBy("plant_id_eia", "owner").agg(F.sum("MW_Total_Capacity").alias("mw"))
    total = per_owner.groupBy("plant_id_eia").agg(F.sum("mw").alias("_t"))
    return (per_owner.join(total, "plant_id_eia")
            .select("plant_id_eia", "owner", F.try_divide(F.col("mw"), F.col("_t")).alias("ownership_share")))


def normalize_column_names(spark: SparkSession, root: str, prefix: str = "", max_len: int | None = None) -> DataFrame:
    """Snake-case names of the snapshot table's columns, in order."""
    from gridledger.operators.names import normalized_names_frame
    return normalized_names_frame(_snapshots(spark, root), prefix, max_len)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what some of
# the jobs above return; the tests compare the jobs with it.

SCAN_DATED_SNAPSHOTS_SQL = r"""
SELECT source_file,
       CAST(strptime(regexp_extract(source_file, '(\d{4}_\d{2}_\d{2})', 1), '%Y_%m_%d') AS TIMESTAMP) AS report_date,
       ProjectName, Status, MW_Total_Capacity
FROM project_snapshots
"""

FIRST_OF_MULTIVALUE_SQL = r"""
SELECT States, Counties, EIAPlantCode,
       nullif(regexp_replace(split_part(regexp_replace(States, ';', ',', 'g'), ',', 1), '^\s+|\s+$', '', 'g'), '')
         AS first_state,
       nullif(regexp_replace(split_part(regexp_replace(Counties, ';', ',', 'g'), ',', 1), '^\s+|\s+$', '', 'g'), '')
         AS first_county,
       nullif(regexp_replace(split_part(regexp_replace(EIAPlantCode, ';', ',', 'g'), ',', 1), '^\s+|\s+$', '', 'g'), '')
         AS first_plant_code
FROM (SELECT DISTINCT States, Counties, EIAPlantCode FROM project_snapshots)
"""

STABLE_PROJECT_ID_SQL = r"""
WITH d AS (SELECT DISTINCT ProjectName, PhaseName, PhaseType, MW_Total_Capacity, States, Counties
           FROM project_snapshots),
t AS (
  SELECT *, concat_ws(' ',
      lower(regexp_replace(coalesce(ProjectName, ''), '^\s+|\s+$', '', 'g')),
      lower(regexp_replace(coalesce(PhaseName, ''), '^\s+|\s+$', '', 'g')),
      lower(regexp_replace(coalesce(PhaseType, ''), '^\s+|\s+$', '', 'g')),
      coalesce(printf('%.3f', MW_Total_Capacity), ''),
      lower(regexp_replace(coalesce(States, ''), '^\s+|\s+$', '', 'g')),
      lower(regexp_replace(coalesce(Counties, ''), '^\s+|\s+$', '', 'g'))) AS txt
  FROM d),
h AS (SELECT *, md5(txt) AS m FROM t),
u AS (
  SELECT *, CAST(('0x' || substr(m, 15, 2) || substr(m, 13, 2) || substr(m, 11, 2) || substr(m, 9, 2)
                  || substr(m, 7, 2) || substr(m, 5, 2) || substr(m, 3, 2) || substr(m, 1, 2)) AS UBIGINT) AS u
  FROM h)
SELECT ProjectName, PhaseName, PhaseType, MW_Total_Capacity, States, Counties,
       CAST(CASE WHEN u >= CAST(9223372036854775808 AS UBIGINT)
                 THEN CAST(u AS HUGEINT) - CAST(18446744073709551616 AS HUGEINT) ELSE CAST(u AS HUGEINT) END
            AS BIGINT) AS proj_id
FROM u
"""

CATEGORY_DRIFT_SQL = r"""
WITH d AS (
  SELECT *, strptime(regexp_extract(source_file, '(\d{4}_\d{2}_\d{2})', 1), '%Y_%m_%d') AS rd FROM project_snapshots),
top2 AS (SELECT DISTINCT rd FROM d ORDER BY rd DESC LIMIT 2),
b AS (SELECT min(rd) AS old_d, max(rd) AS new_d FROM top2),
c AS (
  SELECT Status AS status, count(*) FILTER (WHERE rd = old_d) AS old_n, count(*) FILTER (WHERE rd = new_d) AS new_n
  FROM d, b WHERE rd IN (old_d, new_d) GROUP BY Status)
SELECT status, CAST(old_n AS BIGINT) AS old_n, CAST(new_n AS BIGINT) AS new_n,
       CASE WHEN new_n <> 0 THEN (new_n - old_n) / new_n END AS rel_change
FROM c
"""

RECONCILE_TOTALS_SQL = r"""
WITH d AS (
  SELECT *, strptime(regexp_extract(source_file, '(\d{4}_\d{2}_\d{2})', 1), '%Y_%m_%d') AS rd,
         nullif(regexp_replace(split_part(regexp_replace(States, ';', ',', 'g'), ',', 1), '^\s+|\s+$', '', 'g'), '')
           AS state
  FROM project_snapshots),
top2 AS (SELECT DISTINCT rd FROM d ORDER BY rd DESC LIMIT 2),
b AS (SELECT min(rd) AS old_d, max(rd) AS new_d FROM top2),
o AS (SELECT state, sum(MW_Total_Capacity) AS mw FROM d, b WHERE rd = old_d GROUP BY state),
n AS (SELECT state, sum(MW_Total_Capacity) AS mw FROM d, b WHERE rd = new_d GROUP BY state),
j AS (SELECT coalesce(o.state, n.state) AS state, coalesce(o.mw, 0.0) AS old_mw, coalesce(n.mw, 0.0) AS new_mw
      FROM o FULL JOIN n ON o.state IS NOT DISTINCT FROM n.state)
SELECT state, old_mw, new_mw, CASE WHEN old_mw <> 0 THEN abs(new_mw - old_mw) / old_mw END AS rel_change,
       (CASE WHEN old_mw <> 0 THEN abs(new_mw - old_mw) / old_mw END) IS NULL
         OR abs(new_mw - old_mw) / old_mw <= 0.1 AS passed
FROM j
"""
