"""The batch gold job and the jobs that publish or extend the gold star.

Gold tables are written with :func:`stay_analytics.sources.storage.overwrite_table`:
each write is a new committed version, so the patient dimension can be
replaced while it is read, and a failed run leaves the previous version in
force.  Dimensions are published before the fact, so every committed fact
version refers to committed keys.  The three tables are not replaced
atomically together: one writer per gold folder.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics import schemas
from stay_analytics.functions.columns import as_timestamp
from stay_analytics.operators import kpis, modelling, quality
from stay_analytics.sources.storage import (
    ensure_checkpoint_dir,
    overwrite_table,
    read_table,
    table_exists,
)
from stay_analytics.sources.tables import register_external_table

LOG = logging.getLogger(__name__)

PATIENTS = "patient_versions"
DEPARTMENTS = "department_units"
FACTS = "stay_facts"


class DuplicateKeyError(ValueError):
    """A surrogate key occurs twice; the table is not published."""


def assert_unique(df: DataFrame, *keys: str | Column, table: str) -> None:
    """Raise :class:`DuplicateKeyError` when the values of ``keys`` repeat in ``df``."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).first()
    if dup:
        raise DuplicateKeyError(f"{table}: key {dup[0]} occurs {dup['_n']} times")


def _version_parts() -> list[Column]:
    """What tells patient versions apart; older ones come first and so keep their keys."""
    return [F.unix_micros("effective_from"), F.col("patient_id")]


def overwrite_keyed(
    rows: DataFrame,
    path: str,
    key: str,
    natural: list[Column],
    columns: list[str],
    validate: Callable[[DataFrame], None] | None = None,
    stored: Column | None = None,
) -> None:
    """Publish ``columns`` of ``rows`` as a table in which every ``key`` is unique.

    Keys are hashes, so among very many rows two may share one.  The written files
    show it; the rows are then written again with :func:`modelling.separate_keys`.
    Rows that are equal in their ``natural`` key, too, raise :class:`DuplicateKeyError`.
    So do ``stored`` rows that share a key: others refer to it, so it can't change.
    """
    table = path.rsplit("/", 1)[-1]

    def check(written: DataFrame) -> None:
        assert_unique(written, key, table=table)
        if validate is not None:
            validate(written)

    while True:
        try:
            overwrite_table(rows.select(*columns), path, validate=check)
            return
        except DuplicateKeyError as shared:
            assert_unique(rows, key, *natural, table=table)
            if stored is not None:
                assert_unique(rows.where(stored), key, table=table)
            LOG.warning("%s; writing again with keys told apart", shared)
            rows = modelling.separate_keys(rows, key, natural)


def assert_closed_after_start(patients: DataFrame, as_of) -> None:
    """Raise when a version closed at ``as_of`` did not start before it."""
    at = as_timestamp(as_of)
    bad = (
        patients.where((F.col("effective_to") == at) & (F.col("effective_from") >= at))
        .limit(1)
        .collect()
    )
    if bad:
        raise modelling.HistoryError(
            f"version {bad[0]['surrogate_key']} would close at or before its start"
        )


def publish_patients(patients: DataFrame, path: str, as_of: _dt.datetime | Column) -> None:
    """Publish the patient history merged at ``as_of``, unless its keys or periods are broken."""
    at = as_timestamp(as_of)
    overwrite_keyed(
        patients,
        path,
        "surrogate_key",
        _version_parts(),
        schemas.PATIENT_DIM_COLUMNS,
        validate=lambda written: assert_closed_after_start(written, at),
        stored=F.col("effective_from") < at,
    )


def publish_departments(latest: DataFrame, path: str) -> None:
    """Publish the departments of the latest admissions."""
    departments = modelling.build_department_dim(latest)
    natural = [F.col("department"), F.col("hospital_id")]
    overwrite_keyed(departments, path, "surrogate_key", natural, departments.columns)


@dataclass
class GoldRun:
    """Where a gold refresh wrote its tables, and their row counts."""

    patients_path: str
    departments_path: str
    facts_path: str
    row_counts: dict[str, int]


def gold_paths(gold_root: str) -> dict[str, str]:
    root = gold_root.rstrip("/")
    return {name: f"{root}/{name}" for name in (PATIENTS, DEPARTMENTS, FACTS)}


def refresh_gold(
    silver: DataFrame,
    gold_root: str,
    as_of: _dt.datetime,
    initial_patients: DataFrame | None = None,
) -> GoldRun:
    """Rebuild the gold star from silver at the load time ``as_of``.

    1. Latest admission per patient, materialised once (checkpoint).
    2. Patient history: SCD2 merge into the committed patient table, or into
       ``initial_patients`` on the first run (a first load when neither
       exists).  Published after a uniqueness check of its keys.
    3. Department dimension from the latest rows, checked and published.
    4. Facts resolved against the just-published dimensions, checked and
       published.

    Running it twice on the same input and ``as_of`` leaves the three tables
    equal, keys included.
    """
    spark = silver.sparkSession
    ensure_checkpoint_dir(spark)
    paths = gold_paths(gold_root)
    at = as_timestamp(as_of)

    latest = modelling.latest_admissions(silver.select(*schemas.SILVER_COLUMNS)).checkpoint()

    if table_exists(spark, paths[PATIENTS]):
        existing = read_table(spark, paths[PATIENTS], schemas.PATIENT_DIM_SCHEMA)
        patients = modelling.scd2_apply(existing, latest, at, check_order=False)
    elif initial_patients is not None:
        patients = modelling.scd2_apply(initial_patients, latest, at, check_order=False)
    else:
        patients = modelling.scd2_init(latest, at)

    publish_patients(patients, paths[PATIENTS], at)
    publish_departments(latest, paths[DEPARTMENTS])

    written_patients = read_table(spark, paths[PATIENTS], schemas.PATIENT_DIM_SCHEMA)
    written_departments = read_table(spark, paths[DEPARTMENTS], schemas.DEPARTMENT_DIM_SCHEMA)
    overwrite_keyed(
        modelling.build_stay_facts(latest, written_patients, written_departments, at),
        paths[FACTS],
        "fact_record_id",
        [F.col("patient_id"), F.col("event_seq"), F.col("patient_sk")],
        schemas.FACT_COLUMNS,
    )

    counts = quality.table_row_counts(
        {name: read_table(spark, path) for name, path in paths.items()}
    ).collect()
    LOG.info("gold refresh at %s: %s", as_of, {r["table_name"]: r["row_count"] for r in counts})
    return GoldRun(
        paths[PATIENTS],
        paths[DEPARTMENTS],
        paths[FACTS],
        {r["table_name"]: r["row_count"] for r in counts},
    )


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The committed gold tables of a folder written by :func:`refresh_gold`."""
    paths = gold_paths(gold_root)
    return {
        "patients": read_table(spark, paths[PATIENTS], schemas.PATIENT_DIM_SCHEMA),
        "departments": read_table(spark, paths[DEPARTMENTS], schemas.DEPARTMENT_DIM_SCHEMA),
        "facts": read_table(spark, paths[FACTS], schemas.FACT_SCHEMA),
    }


def register_gold_tables(
    spark: SparkSession, paths: dict[str, str], database: str | None = None
) -> None:
    """Register the three gold folders as typed SQL tables under their names."""
    declared = {
        PATIENTS: schemas.PATIENT_DIM_SCHEMA,
        DEPARTMENTS: schemas.DEPARTMENT_DIM_SCHEMA,
        FACTS: schemas.FACT_SCHEMA,
    }
    for name, path in paths.items():
        full = f"{database}.{name}" if database else name
        register_external_table(spark, full, path, declared[name])


# Two base views hold the joins; each KPI is an aggregate over one of them.
# ``{at}`` is the database prefix of tables and views.
BASE_VIEW_SQL = {
    "patient_stays": "SELECT stay.*, patient.gender FROM {at}stay_facts stay "
    "JOIN {at}patient_versions patient ON patient.surrogate_key = stay.patient_sk",
    "department_stays": "SELECT stay.*, unit.department FROM {at}vw_healthcare_patient_stays stay "
    "JOIN {at}department_units unit ON unit.surrogate_key = stay.department_sk",
}

# KPI view -> base view, grouping columns, name of the measure, measure.
KPI_VIEW_MEASURES = {
    "bed_occupancy": (
        "patient_stays", "gender", "bed_occupancy_percent",
        "100.0D * try_divide(count(bed_id) FILTER (WHERE is_currently_admitted), count(bed_id))",
    ),
    "bed_turnover_rate": (
        "patient_stays", "gender", "bed_turnover_rate",
        "try_divide(count(DISTINCT fact_record_id), count(DISTINCT bed_id))",
    ),
    "patient_demographics": (
        "patient_stays", "gender", "total_patients", "count(fact_record_id) FILTER (WHERE is_currently_admitted)",
    ),
    "avg_treatment_duration": (
        "department_stays", "department, gender", "avg_treatment_duration", "avg(length_of_stay_hours)",
    ),
    "patient_volume_trend": (
        "patient_stays", "admission_date, gender", "patient_count", "count(DISTINCT fact_record_id)",
    ),
    "department_inflow": (
        "department_stays", "department, gender", "patient_count",
        "count(fact_record_id) FILTER (WHERE is_currently_admitted)",
    ),
    "treatment_duration_summary": (
        "department_stays", "department, gender", "avg_treatment_duration", "avg(length_of_stay_hours)",
    ),
}


def kpi_view_sql(name: str) -> str:
    """The query of one KPI view, with ``{at}`` for the database prefix."""
    if name == "overstay_patients":  # groups without an overstay are absent
        return (
            "SELECT department, gender, count(fact_record_id) AS overstay_count "
            "FROM {at}vw_healthcare_department_stays "
            f"WHERE length_of_stay_hours > {float(kpis.OVERSTAY_HOURS)}D GROUP BY department, gender"
        )
    base, groups, column, measure = KPI_VIEW_MEASURES[name]
    return f"SELECT {groups}, {measure} AS {column} FROM {{at}}{kpis.VIEW_PREFIX}{base} GROUP BY {groups}"


def publish_kpi_sql_views(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Create the eight KPI views in the catalog, over its gold tables.

    The views are catalog entries, so every session on the catalog can query
    them.  They name the tables, so each query resolves them anew: after a
    refresh, re-registering the tables (:func:`register_gold_tables`) is
    enough for every view to return the new version.  Returns one row per
    view with the number of rows it returns now.
    """
    at = f"`{database}`." if database else ""
    views = BASE_VIEW_SQL | {name: kpi_view_sql(name) for name in kpis.KPI_VIEWS}
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {at}{kpis.VIEW_PREFIX}{name} AS {sql.format(at=at)}")
    counts = quality.table_row_counts({kpis.VIEW_PREFIX + n: spark.table(f"{at}{kpis.VIEW_PREFIX}{n}") for n in kpis.KPI_VIEWS})
    return counts.withColumnRenamed("table_name", "view_name")


def stays_with_patient_at_admission(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Each stay fact with the patient versions valid when it began.

    The stay's patient is the id of the version its ``patient_sk`` names;
    its versions are that patient's rows whose [effective_from,
    effective_to) contains the admission (NULL end open).  One row per stay
    and containing version; a stay with an unknown key, or with no
    containing version, keeps one row with NULL version columns.  Both
    joins are equi-joins (on the key, then on the patient id, whose versions
    are few) with the validity test as a join condition.
    """
    owners = patients.select(
        F.col("surrogate_key").alias("patient_sk"), F.col("patient_id")
    )
    versions = patients.select(
        F.col("patient_id").alias("_vid"),
        F.col("surrogate_key").alias("version_key"),
        "gender",
        "age",
        F.col("effective_from").alias("_from"),
        F.col("effective_to").alias("_to"),
    )
    stays = facts.select("fact_record_id", "patient_sk", "admission_time").join(
        owners, "patient_sk", "left"
    )
    valid = (
        (stays["patient_id"] == versions["_vid"])
        & (versions["_from"] <= stays["admission_time"])
        & (versions["_to"].isNull() | (versions["_to"] > stays["admission_time"]))
    )
    return stays.join(versions, valid, "left").select(
        "fact_record_id", "patient_id", "admission_time", "version_key", "gender", "age"
    )


def upsert_stay_facts(
    facts: DataFrame,
    incoming: DataFrame,
    patients: DataFrame,
    departments: DataFrame,
    as_of: _dt.datetime,
) -> DataFrame:
    """Merge new admissions into a stay fact table keyed by patient.

    Existing facts are traced to their patient id through ``patient_sk``;
    incoming admissions (one per patient, the latest) become facts against
    the current dimensions, one for each current version.  A patient's stored
    facts are replaced only when the incoming admission is as late as the
    latest of them.  Facts whose key resolves to no patient are kept as they
    are, unless the same admission comes in again.  Merging the same admissions
    twice changes nothing.  Returns the stored fact columns.
    """
    at = as_timestamp(as_of)
    owners = patients.select(
        F.col("surrogate_key").alias("patient_sk"), F.col("patient_id").alias("_owner")
    )
    old = facts.join(owners, "patient_sk", "left")
    new = modelling.build_stay_facts(
        modelling.latest_admissions(incoming), patients, departments, at
    )
    again = new.select("fact_record_id")
    unowned = old.where(F.col("_owner").isNull()).join(again, "fact_record_id", "left_anti").select(*schemas.FACT_COLUMNS)
    owned = old.where(F.col("_owner").isNotNull())
    stored = owned.groupBy("_owner").agg(F.max("admission_time").alias("_stored"))
    arrived = new.groupBy(F.col("patient_id").alias("_owner")).agg(F.max("admission_time").alias("_arrived"))
    replaced = arrived.join(stored, "_owner", "left").where(
        F.col("_stored").isNull() | (F.col("_arrived") >= F.col("_stored"))
    ).select("_owner")
    kept = owned.join(replaced, "_owner", "left_anti").select(*schemas.FACT_COLUMNS)
    fresh = new.join(replaced, new["patient_id"] == replaced["_owner"], "left_semi").select(*schemas.FACT_COLUMNS)
    orphans = new.where(F.col("patient_id").isNull()).select(*schemas.FACT_COLUMNS)
    return kept.unionByName(fresh).unionByName(unowned).unionByName(orphans)


def scd2_daily_backfill(
    silver: DataFrame,
    initial_patients: DataFrame,
    out_path: str,
    first_day: _dt.date,
    last_day: _dt.date,
    block_days: int = 10,
) -> DataFrame:
    """Rebuild patient history day by day over a span and return the final table.

    The days are applied in order by :func:`modelling.scd2_daily_history`, which
    takes a block of ``block_days`` in a single pass.  Each block is checked for
    unique keys and for versions closed before they start, and committed as
    ``<out_path>/through-<last day>``.  A run that finds blocks committed there
    continues after the last of them; ``silver``, ``initial_patients`` and the
    span must be those of the broken-off run.
    """
    spark = silver.sparkSession
    dim = initial_patients.select(*schemas.PATIENT_DIM_COLUMNS)
    day = first_day
    while day <= last_day:
        end = min(day + _dt.timedelta(days=block_days - 1), last_day)
        block = f"{out_path.rstrip('/')}/through-{end}"
        if not table_exists(spark, block):
            history = modelling.scd2_daily_history(dim, silver.select(*schemas.SILVER_COLUMNS), day, end)
            start = as_timestamp(_dt.datetime.combine(day, _dt.time(), _dt.timezone.utc))
            overwrite_keyed(
                history,
                block,
                "surrogate_key",
                _version_parts(),
                schemas.PATIENT_DIM_COLUMNS,
                validate=_history_check(dim),
                stored=F.col("effective_from") <= start,
            )
        dim = read_table(spark, block, schemas.PATIENT_DIM_SCHEMA)
        day = end + _dt.timedelta(days=1)
    return dim


def _history_check(before: DataFrame) -> Callable[[DataFrame], None]:
    was_current = before.where(F.col("is_current")).select(F.col("surrogate_key").alias("_k"))

    def check(written: DataFrame) -> None:
        closed_early = (
            written.join(was_current, F.col("surrogate_key") == F.col("_k"), "left_semi")
            .where(~F.col("is_current") & (F.col("effective_to") <= F.col("effective_from")))
            .limit(1)
            .collect()
        )
        if closed_early:
            raise modelling.HistoryError("a version would close before it starts")

    return check
