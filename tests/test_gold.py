"""The gold job: idempotent reruns, key references and refusal to publish duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stay_analytics.operators import modelling
from stay_analytics.plans import batch, gold
from stay_analytics.sources.storage import ensure_checkpoint_dir, new_run_dir, table_exists
from stay_analytics.sources.tables import read_star
from tests.oracle import normalise, spark_rows


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    run = new_run_dir(spark, "gold-test-silver")
    return batch.write_silver(spark, small_dir, run)


def _tables(spark, root):
    star = gold.read_gold(spark, root)
    return {k: normalise(spark_rows(v)) for k, v in star.items()}


def test_rerun_leaves_tables_equal(spark, small_dir, silver):
    root = f"{new_run_dir(spark, 'gold-test')}/gold"
    initial = read_star(spark, small_dir)["patients"]
    first = gold.refresh_gold(silver, root, batch.AS_OF, initial_patients=initial)
    before = _tables(spark, root)
    second = gold.refresh_gold(silver, root, batch.AS_OF, initial_patients=initial)
    assert _tables(spark, root) == before
    assert first.row_counts == second.row_counts


def test_fact_keys_point_at_published_rows(spark, small_dir, silver):
    root = f"{new_run_dir(spark, 'gold-test')}/gold"
    gold.refresh_gold(silver, root, batch.AS_OF, initial_patients=read_star(spark, small_dir)["patients"])
    star = gold.read_gold(spark, root)
    current = star["patients"].where(F.col("is_current")).select(F.col("surrogate_key").alias("patient_sk"))
    departments = star["departments"].select(F.col("surrogate_key").alias("department_sk"))
    facts = star["facts"]
    assert facts.where(F.col("patient_sk").isNotNull()).join(current, "patient_sk", "left_anti").count() == 0
    assert facts.where(F.col("department_sk").isNotNull()).join(departments, "department_sk", "left_anti").count() == 0
    assert facts.count() >= batch.latest_admission_per_patient(spark, small_dir).count()


def test_duplicate_key_is_not_published(spark, small_dir, silver):
    root = f"{new_run_dir(spark, 'gold-test')}/gold"
    initial = read_star(spark, small_dir)["patients"]
    # Made-up damage: one version copied under a second patient id with the same key.
    first = initial.limit(1).withColumn("patient_id", F.lit("made-up-copy"))
    damaged = initial.unionByName(first)
    with pytest.raises(gold.DuplicateKeyError):
        gold.refresh_gold(silver, root, batch.AS_OF, initial_patients=damaged)
    assert not table_exists(spark, f"{root}/{gold.PATIENTS}")
    assert not table_exists(spark, f"{root}/{gold.FACTS}")


def test_keys_that_collide_are_told_apart(spark, silver, monkeypatch):
    """Half of the patients, departments and facts get one hash each, and the star still holds."""
    real = {name: getattr(modelling, name) for name in ("patient_version_key", "department_key", "fact_key")}
    clash = {
        "patient_version_key": lambda patient, start: F.when(patient < "8", F.lit(7)).otherwise(real["patient_version_key"](patient, start)),
        "department_key": lambda department, hospital: F.when(hospital < 3, F.lit(7)).otherwise(real["department_key"](department, hospital)),
        "fact_key": lambda patient, message, version: F.when(message % 2 == 0, F.lit(7)).otherwise(real["fact_key"](patient, message, version)),
    }
    for name, key in clash.items():
        monkeypatch.setattr(modelling, name, key)
    roots = [f"{new_run_dir(spark, 'gold-test')}/gold" for _ in range(2)]
    for root in roots:
        gold.refresh_gold(silver, root, batch.AS_OF)
    assert _tables(spark, roots[0]) == _tables(spark, roots[1])
    before = _tables(spark, roots[0])
    gold.refresh_gold(silver, roots[0], batch.AS_OF)
    assert _tables(spark, roots[0]) == before
    star = gold.read_gold(spark, roots[0])
    for table, key in (("patients", "surrogate_key"), ("departments", "surrogate_key"), ("facts", "fact_record_id")):
        keys = [r[0] for r in star[table].select(key).collect()]
        assert len(keys) == len(set(keys)) and keys.count(7) == 1, table
    # Every fact still leads to its own patient.
    latest = modelling.latest_admissions(silver).where("patient_id IS NOT NULL").select("patient_id", "admission_time")
    owners = star["patients"].select(F.col("surrogate_key").alias("patient_sk"), "patient_id")
    traced = star["facts"].join(owners, "patient_sk").where("patient_id IS NOT NULL").select("patient_id", "admission_time")
    assert sorted(map(tuple, traced.collect())) == sorted(map(tuple, latest.collect()))


def test_daily_refresh_publishes_eight_views(spark, small_dir):
    from stay_analytics.streaming import jobs

    counts = {r.view_name: r.row_count for r in jobs.daily_kpi_refresh(spark, small_dir).collect()}
    assert len(counts) == 8 and all(n >= 0 for n in counts.values())
    assert spark.table("vw_healthcare_overstay_patients").columns == [
        "department", "gender", "overstay_count"
    ]


def test_sql_views_equal_dataframe_kpis_and_follow_tables(spark, small_dir):
    from stay_analytics.operators import kpis
    from stay_analytics.sources.storage import overwrite_table

    star = read_star(spark, small_dir)
    frames = kpis.kpi_frames(star["facts"], star["patients"], star["departments"])
    root = f"{new_run_dir(spark, 'views-test')}/gold"
    paths = gold.gold_paths(root)
    overwrite_table(star["patients"], paths[gold.PATIENTS])
    overwrite_table(star["departments"], paths[gold.DEPARTMENTS])
    overwrite_table(star["facts"], paths[gold.FACTS])
    gold.register_gold_tables(spark, paths)
    counts = {r.view_name: r.row_count for r in gold.publish_kpi_sql_views(spark).collect()}
    assert len(counts) == 8
    for name in kpis.KPI_VIEWS:
        view = spark.newSession().table(kpis.VIEW_PREFIX + name)
        assert view.columns == frames[name].columns, name
        assert normalise(spark_rows(view)) == normalise(spark_rows(frames[name])), name
    # A new version of the facts, re-registered, is what the views return next.
    overwrite_table(star["facts"].where(F.col("length_of_stay_hours") > 50), paths[gold.FACTS])
    gold.register_gold_tables(spark, paths)
    fewer = spark.table("vw_healthcare_department_inflow").agg(F.sum("patient_count")).first()[0]
    before = frames["department_inflow"].agg(F.sum("patient_count")).first()[0]
    assert fewer < before


def test_merging_the_same_admissions_twice_changes_nothing(spark, small_dir, silver):
    star = read_star(spark, small_dir)

    def merge(facts):
        merged = gold.upsert_stay_facts(facts, silver, star["patients"], star["departments"], batch.AS_OF)
        return merged.checkpoint()

    ensure_checkpoint_dir(spark)
    once = merge(star["facts"])
    assert once.count() == once.select("fact_record_id").distinct().count() > star["facts"].count()
    assert normalise(spark_rows(merge(once))) == normalise(spark_rows(once))


def test_merged_facts_hold_the_latest_stay_of_each_patient(spark, small_dir, silver):
    """Recomputed row by row: the later of the stored and the arriving stay wins, the arriving one on a tie."""
    star = read_star(spark, small_dir)
    merged = gold.upsert_stay_facts(star["facts"], silver, star["patients"], star["departments"], batch.AS_OF)
    owner = {r["surrogate_key"]: r["patient_id"] for r in star["patients"].collect()}
    current = {}
    for r in star["patients"].where("is_current").collect():
        current.setdefault(r["patient_id"], []).append(r["surrogate_key"])
    stored, want = {}, []
    for r in star["facts"].collect():
        patient = owner.get(r["patient_sk"])
        (want.append((r["patient_sk"], r["admission_time"])) if patient is None else stored.setdefault(patient, []).append(r))
    latest = {}
    for r in silver.collect():
        best = latest.get(r["patient_id"])
        if best is None or (r["admission_time"], r["event_seq"]) > (best["admission_time"], best["event_seq"]):
            latest[r["patient_id"]] = r
    for patient, r in latest.items():
        old = stored.get(patient) if patient is not None else None
        if old is None or r["admission_time"] >= max(o["admission_time"] for o in old):
            stored.pop(patient, None) if patient is not None else None
            keys = current.get(patient, [None]) if patient is not None else [None]
            want += [(key, r["admission_time"]) for key in keys]
    want += [(o["patient_sk"], o["admission_time"]) for rows in stored.values() for o in rows]
    got = [(r["patient_sk"], r["admission_time"]) for r in merged.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
