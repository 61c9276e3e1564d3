"""Batch jobs over a folder of tables.

Every function takes the session and the folder holding the tables
(``admission_messages``, ``patient_versions``, ``stay_facts``,
``department_units``) and returns a lazy DataFrame.  Jobs that write (the
gold refresh and friends) write under a fresh folder below the session's
checkpoint directory and return what they wrote.

The load time ``as_of`` defaults to 2025-03-30T00:00:00Z, the end of the
message span, so results are repeatable; production runs pass their own.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics import schemas
from stay_analytics.functions.columns import as_timestamp
from stay_analytics.operators import cleaning, erasure, kpis, modelling, quality, release, standards, stays
from stay_analytics.plans import gold
from stay_analytics.sources.storage import (
    create_table_if_absent,
    ensure_checkpoint_dir,
    new_run_dir,
    overwrite_table,
    read_table,
    table_exists,
)
from stay_analytics.sources.tables import read_admission_messages, read_star, table_path

AS_OF = schemas.AS_OF_DEFAULT

# Hour grid of the census timeline: the full hours of the message span.
CENSUS_START = _dt.datetime(2025, 3, 1, 0, 0, tzinfo=_dt.timezone.utc)
CENSUS_END = _dt.datetime(2025, 3, 29, 23, 0, tzinfo=_dt.timezone.utc)

# Capacity of the hospital group.
HOSPITALS, BEDS_PER_HOSPITAL = 7, 500

# Moment of the point-in-time patient lookup.
LOOKUP_AT = _dt.datetime(2025, 2, 1, 0, 0, tzinfo=_dt.timezone.utc)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_admission_messages(spark, root)


def _silver(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return cleaning.clean_messages(_messages(spark, root), as_of)


def _stays(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return stays.stays_from_messages(_messages(spark, root), as_of)


def _latest(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return modelling.latest_admissions(_silver(spark, root, as_of))


# Cleaning -------------------------------------------------------------------


def parse_admission_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Raw message bytes to typed event fields, one row per message, no repair."""
    return cleaning.parse_payload(_messages(spark, root))


def clean_admissions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows in one batch: parse, clamp admission times, repair ages."""
    return _silver(spark, root)


def dedup_admissions_batch(spark: SparkSession, root: str) -> DataFrame:
    """First delivery (lowest event_seq) of each distinct payload."""
    return cleaning.first_delivery_per_payload(_messages(spark, root))


def silver_with_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Silver built from the first delivery of each distinct payload."""
    return cleaning.clean_messages(
        cleaning.first_delivery_per_payload(_messages(spark, root)), AS_OF
    )


def standardise_silver(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Silver without repeats, in one spelling, and without messages that can't be read.

    Writes the tables ``silver`` and ``quarantine`` under ``target`` (a fresh run
    folder by default) and returns the silver one.  The quarantine has the text
    and the reason of every distinct unreadable message; bronze keeps them too.
    """
    target = target or new_run_dir(spark, "standard-silver")
    ensure_checkpoint_dir(spark)
    deliveries = cleaning.first_delivery_per_payload(_messages(spark, root))
    reason = cleaning.reason_of(F.col("_text"), F.col("_obj"))
    extra = {"reason": reason, "payload_text": F.when(reason.isNotNull(), F.col("_text"))}
    parsed = cleaning.parse_fields(deliveries, cleaning.payload_text(), ("event_seq", "arrival_ts"), extra).checkpoint()
    unreadable = parsed.where(F.col("reason").isNotNull())
    overwrite_table(unreadable.select("event_seq", "arrival_ts", "reason", "payload_text"), f"{target}/quarantine")
    silver = cleaning.repair(parsed.where(F.col("reason").isNull()), AS_OF)
    overwrite_table(standards.standardise(silver), f"{target}/silver")
    return read_table(spark, f"{target}/silver")


def replay_silver_as_messages(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows turned back into JSON messages for replay or backfill."""
    return cleaning.encode_payload(_silver(spark, root))


def malformed_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload is not one JSON object, with the reason."""
    return quality.malformed_messages(_messages(spark, root))


# Modelling ------------------------------------------------------------------


def latest_admission_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest cleaned admission."""
    return _latest(spark, root)


def scd2_init_patients(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """First load of the patient history from the latest admissions.

    Writes the dimension at ``target`` (a fresh run folder by default) only
    when no committed table exists there, and returns the committed table.
    """
    target = target or f"{new_run_dir(spark, 'scd2-init')}/{gold.PATIENTS}"
    create_table_if_absent(modelling.scd2_init(_latest(spark, root), AS_OF), target)
    return read_table(spark, target, schemas.PATIENT_DIM_SCHEMA)


def detect_patient_changes(spark: SparkSession, root: str) -> DataFrame:
    """Label incoming patients new, changed or same against current versions."""
    dim = read_star(spark, root)["patients"]
    return modelling.detect_changes(
        _latest(spark, root).select("patient_id", "gender", "age"), dim
    )


def scd2_apply_patients(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The patient dimension after merging the latest admissions at as_of.

    The dimension at ``target`` is replaced while it is read: the merge reads
    the committed version and writes the next one, which is published only
    after its keys are checked.  Without ``target`` the stored
    ``patient_versions`` are first copied into a fresh run folder.
    """
    if target is None:
        target = f"{new_run_dir(spark, 'scd2-apply')}/{gold.PATIENTS}"
        create_table_if_absent(read_star(spark, root)["patients"], target)
    dim = read_table(spark, target, schemas.PATIENT_DIM_SCHEMA)
    merged = modelling.scd2_apply(dim, _latest(spark, root), AS_OF, check_order=False)
    gold.publish_patients(merged, target, AS_OF)
    return read_table(spark, target, schemas.PATIENT_DIM_SCHEMA)


def build_department_dim(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Department dimension rebuilt from the latest admissions.

    Replaces the table at ``target`` (a fresh run folder by default) and
    returns what was committed.
    """
    target = target or f"{new_run_dir(spark, 'department-dim')}/{gold.DEPARTMENTS}"
    gold.publish_departments(_latest(spark, root), target)
    return read_table(spark, target, schemas.DEPARTMENT_DIM_SCHEMA)


def build_stay_fact(spark: SparkSession, root: str) -> DataFrame:
    """Stay facts of the latest admissions against the stored dimensions."""
    star = read_star(spark, root)
    return modelling.build_stay_facts(
        _latest(spark, root), star["patients"], star["departments"], AS_OF
    )


def admission_history_fact(spark: SparkSession, root: str) -> DataFrame:
    """Stay facts for every admission, not only each patient's latest."""
    star = read_star(spark, root)
    return modelling.build_stay_facts(
        _stays(spark, root), star["patients"], star["departments"], AS_OF
    )


def messages_to_overstays(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages to overstays per department and gender, nothing stored.

    No gold table is written: the star is built on the fly.  The latest
    admissions feed the patient dimension, the department dimension and the
    facts, so they are computed once and kept as a reliable checkpoint
    rather than re-derived from the raw messages for each.
    """
    ensure_checkpoint_dir(spark)
    latest = _latest(spark, root).checkpoint()
    patients = modelling.scd2_init(latest, AS_OF)
    departments = modelling.build_department_dim(latest)
    facts = modelling.fact_table(
        modelling.build_stay_facts(latest, patients, departments, AS_OF)
    )
    return kpis.overstay_patients(kpis.full_star(facts, patients, departments))


def patient_record_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each latest patient's tracked attributes."""
    return quality.patient_record_hashes(_latest(spark, root))


def patient_as_of_lookup(spark: SparkSession, root: str, at=LOOKUP_AT) -> DataFrame:
    """Patient versions valid at a given moment."""
    t = as_timestamp(at)
    dim = read_star(spark, root)["patients"]
    return dim.where(
        (F.col("effective_from") <= t)
        & (F.col("effective_to").isNull() | (F.col("effective_to") > t))
    )


# KPI views ------------------------------------------------------------------


def _patient_star(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.patient_star(star["facts"], star["patients"])


def _full_star(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.full_star(star["facts"], star["patients"], star["departments"])


def _dept_facts(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.department_facts(star["facts"], star["departments"])


def bed_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Share of bed-holding stays still admitted, by gender."""
    return kpis.bed_occupancy(_patient_star(spark, root))


def bed_turnover_rate(spark: SparkSession, root: str) -> DataFrame:
    """Stays per distinct bed, by gender."""
    return kpis.bed_turnover_rate(_patient_star(spark, root))


def patient_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Patients still admitted, by gender."""
    return kpis.patient_demographics(_patient_star(spark, root))


def avg_treatment_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean length of stay by department and gender."""
    return kpis.avg_treatment_duration(_full_star(spark, root))


def treatment_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean length of stay by department and gender, second report name."""
    return kpis.treatment_duration_summary(_full_star(spark, root))


def patient_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Stays per admission day and gender."""
    return kpis.patient_volume_trend(_patient_star(spark, root))


def department_inflow(spark: SparkSession, root: str) -> DataFrame:
    """Patients still admitted per department and gender."""
    return kpis.department_inflow(_full_star(spark, root))


def overstay_patients(spark: SparkSession, root: str) -> DataFrame:
    """Stays over 50 hours by department and gender."""
    return kpis.overstay_patients(_full_star(spark, root))


def overstay_stays(spark: SparkSession, root: str) -> DataFrame:
    """Each stay over 50 hours with department, hospital and gender."""
    return kpis.overstay_stays(_full_star(spark, root))


def stay_report_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with its patient and department attributes."""
    return kpis.stay_report_wide(_full_star(spark, root))


def deidentified_stay_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Stays for researchers: coded patients, coarse values, no small groups.

    Codes repeat only with the same ``secret``; without one, a new secret is drawn.
    """
    return release.deidentified_stays(stay_report_wide(spark, root), secret or secrets.token_hex(32))


def bed_occupancy_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy share and beds in use per hospital and department."""
    return kpis.bed_occupancy_by_hospital(_full_star(spark, root))


def los_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Stays per department and length-of-stay band."""
    return kpis.los_histogram(_dept_facts(spark, root))


def los_percentiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact 50th, 90th and 99th percentile of stay length per department."""
    return kpis.los_percentiles_exact(_dept_facts(spark, root))


def approx_los_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of stay length per department."""
    return kpis.approx_los_percentiles(_dept_facts(spark, root))


# Quality reports --------------------------------------------------------------


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Sequence numbers landed more than once."""
    return quality.duplicate_deliveries(_messages(spark, root))


def resent_payload_report(spark: SparkSession, root: str) -> DataFrame:
    """Payloads sent again under new sequence numbers."""
    return quality.resent_payloads(_messages(spark, root))


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets missing inside each source partition."""
    return quality.offset_gaps(_messages(spark, root))


def trace_messages_to_reports(spark: SparkSession, root: str) -> DataFrame:
    """Whether each message's stay reaches the KPI views, and if not, what kept it out."""
    return quality.message_outcomes(_messages(spark, root), AS_OF)


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages arriving more than 72 hours after their admission."""
    return quality.late_messages(_messages(spark, root))


def data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily defect counts by arrival day."""
    return quality.data_quality_daily(_messages(spark, root), AS_OF)


def department_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Departments written in several ways."""
    return quality.department_spelling_variants(_silver(spark, root))


def patient_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose messages disagree on gender or age."""
    return quality.patient_attribute_conflicts(_stays(spark, root))


def unknown_department_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Department and hospital pairs in the messages the dimension lacks."""
    return quality.unknown_department_pairs(
        _silver(spark, root), read_star(spark, root)["departments"]
    )


def department_dim_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs added or removed by rebuilding the department dimension."""
    rebuilt = modelling.build_department_dim(_latest(spark, root))
    return quality.department_dim_changes(rebuilt, read_star(spark, root)["departments"])


def gold_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of key and history rules in the gold star, per check."""
    star = read_star(spark, root)
    return quality.gold_integrity(star["patients"], star["departments"], star["facts"])


def gold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each gold table."""
    star = read_star(spark, root)
    return quality.table_row_counts(
        {
            "patient_versions": star["patients"],
            "department_units": star["departments"],
            "stay_facts": star["facts"],
        }
    )


# Stay analytics ---------------------------------------------------------------


def readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    """Admissions within 30 days after the same patient's previous discharge."""
    return stays.readmissions(_stays(spark, root))


def bed_turnaround_hours(spark: SparkSession, root: str) -> DataFrame:
    """Idle hours between consecutive stays of each bed."""
    return stays.bed_turnaround(_stays(spark, root))


def bed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Beds booked for overlapping stays."""
    return stays.bed_conflicts(_stays(spark, root))


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Adjoining stays of each patient as one episode of care."""
    return stays.care_episodes(silver_with_dedup(spark, root))


def patient_pathways(spark: SparkSession, root: str) -> DataFrame:
    """Ways of patients through the departments, how often and how long, without unidentified patients."""
    silver = silver_with_dedup(spark, root)
    return stays.patient_pathways(silver.where(F.col("patient_id") != schemas.UNIDENTIFIED_PATIENT))


def bed_utilisation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each hospital's bed-hours in use per day of the census span."""
    days = CENSUS_START.date(), CENSUS_END.date()
    return stays.bed_utilisation(_stays(spark, root), *days, hospitals=HOSPITALS, beds=BEDS_PER_HOSPITAL)


def hourly_census_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Patients in each hospital at the start of every hour of the span."""
    return stays.hourly_census(_stays(spark, root), CENSUS_START, CENSUS_END)


def census_by_hospital_department(spark: SparkSession, root: str) -> DataFrame:
    """Current inpatients per hospital and department, latest admissions."""
    return stays.census_by_hospital_department(_latest(spark, root), AS_OF)


def admissions_by_day_department(spark: SparkSession, root: str) -> DataFrame:
    """Daily admissions and distinct patients per hospital and department."""
    return stays.admissions_by_day_department(_stays(spark, root))


def approx_distinct_patients_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per day and hospital."""
    return stays.approx_distinct_patients_daily(_stays(spark, root))


def busiest_beds_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used beds of each hospital."""
    return stays.busiest_beds(_stays(spark, root), 10)


def bed_sharing_components(spark: SparkSession, root: str) -> DataFrame:
    """Patients linked through shared beds, as connected components."""
    return stays.bed_sharing_components(_stays(spark, root))


# Erasure ----------------------------------------------------------------------


def ids_to_erase(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable sixteenth of all patients: stored ids of the usual form that end in f."""
    of_form = F.lower("patient_id").rlike(f"^{erasure.UUID_FORM}$") & F.lower("patient_id").endswith("f")
    return read_star(spark, root)["patients"].where(of_form).select("patient_id").distinct()


def erase_patients(spark: SparkSession, root: str, ids: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Messages, patient history and stay facts written without the patients in ``ids``, and the rows removed from each.

    The tables go to ``target``, a folder without tables (a fresh run folder by
    default), which thus never holds an erased row.  The tables that were read stay
    as they are until their owner puts the new ones in their place and deletes them.
    After a run that broke off, start again with another folder.
    """
    target = target or new_run_dir(spark, "erase-patients")
    names = ("admission_messages", gold.PATIENTS, gold.FACTS)
    if any(table_exists(spark, f"{target}/{name}") for name in names):
        raise ValueError(f"{target} holds tables already")
    tables = [read_table(spark, table_path(spark, root, name)) for name in names]
    kept = erasure.without_patients(*tables, ids_to_erase(spark, root) if ids is None else ids)
    counts = []
    for name, before, after in zip(names, tables, kept, strict=True):
        overwrite_table(after, f"{target}/{name}")
        left = read_table(spark, f"{target}/{name}").count()
        counts.append((name, before.count() - left, left))
    return spark.createDataFrame(counts, "table_name string, removed_rows long, kept_rows long")


# Gold jobs -------------------------------------------------------------------

# Days replayed by the history backfill: the message span.
BACKFILL_FIRST_DAY = _dt.date(2025, 3, 1)
BACKFILL_LAST_DAY = _dt.date(2025, 3, 30)


def write_silver(spark: SparkSession, root: str, run_dir: str, as_of=AS_OF) -> DataFrame:
    """Clean the messages into a silver table under ``run_dir`` and read it back."""
    path = f"{run_dir}/silver"
    overwrite_table(_silver(spark, root, as_of), path)
    return read_table(spark, path, schemas.SILVER_SCHEMA)


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """The whole gold job over the messages, merging into ``patient_versions``.

    Writes silver, then the three gold tables, under a fresh run folder and
    returns the written fact table.
    """
    run_dir = new_run_dir(spark, "refresh-gold")
    silver = write_silver(spark, root, run_dir)
    existing = read_star(spark, root)["patients"]
    run = gold.refresh_gold(silver, f"{run_dir}/gold", AS_OF, initial_patients=existing)
    return read_table(spark, run.facts_path, schemas.FACT_SCHEMA)


def register_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the three gold tables in the catalog and read the facts through it."""
    paths = {
        name: table_path(spark, root, name)
        for name in (gold.PATIENTS, gold.DEPARTMENTS, gold.FACTS)
    }
    gold.register_gold_tables(spark, paths)
    return spark.table(gold.FACTS)


def publish_kpi_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the gold tables and the eight KPI views over them.

    The views are SQL over the registered tables, so they follow the tables
    at query time.  Returns how many rows each view returns now.
    """
    paths = {
        name: table_path(spark, root, name)
        for name in (gold.PATIENTS, gold.DEPARTMENTS, gold.FACTS)
    }
    gold.register_gold_tables(spark, paths)
    return gold.publish_kpi_sql_views(spark)


def scd2_daily_backfill(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Patient history rebuilt day by day over the message span.

    Pass the ``run_dir`` of a broken-off run to continue after its last finished
    days; by default a fresh folder is used.
    """
    run_dir = run_dir or new_run_dir(spark, "scd2-backfill")
    if not table_exists(spark, f"{run_dir}/silver"):
        write_silver(spark, root, run_dir)
    silver = read_table(spark, f"{run_dir}/silver", schemas.SILVER_SCHEMA)
    return gold.scd2_daily_backfill(
        silver,
        read_star(spark, root)["patients"],
        f"{run_dir}/patient_versions",
        BACKFILL_FIRST_DAY,
        BACKFILL_LAST_DAY,
    )


def stays_with_patient_at_admission(spark: SparkSession, root: str) -> DataFrame:
    """Every stay fact with the patient versions valid at its admission."""
    star = read_star(spark, root)
    return gold.stays_with_patient_at_admission(star["facts"], star["patients"])


def upsert_stay_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored stay facts with the messages' latest admissions merged in."""
    star = read_star(spark, root)
    return gold.upsert_stay_facts(
        star["facts"], _silver(spark, root), star["patients"], star["departments"], AS_OF
    )
