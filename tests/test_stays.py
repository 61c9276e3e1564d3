"""Stay analytics without SQL statements: checked against brute force or bounds."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stay_analytics.plans import batch, models
from stay_analytics.operators import kpis
from stay_analytics.operators import models as model_ops
from stay_analytics.operators import stays as stay_ops

DAY_US = 86_400_000_000


def _components_brute_force(rows):
    """Union-find over every linked pair of stays on the same bed."""
    by_bed = {}
    for r in rows:
        by_bed.setdefault((r.hospital_id, r.bed_id), []).append(r)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for group in by_bed.values():
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                if a.patient_id == b.patient_id:
                    continue
                a_end = math.inf if a.d is None else a.d
                b_end = math.inf if b.d is None else b.d
                overlap = a.a < b_end and b.a < a_end
                after_a = a.d is not None and a.d <= b.a <= a.d + DAY_US
                after_b = b.d is not None and b.d <= a.a <= b.d + DAY_US
                if overlap or after_a or after_b:
                    union(a.patient_id, b.patient_id)
    members = {}
    for p in list(parent):
        members.setdefault(find(p), set()).add(p)
    out = set()
    for root, ids in members.items():
        if len(ids) >= 2:
            smallest = min(ids, key=lambda s: s.encode("utf-8"))
            out |= {(p, smallest, len(ids)) for p in ids}
    return out


def _check_components(spark, folder):
    st = batch._stays(spark, folder)
    occ = stay_ops.occupying(st).where(
        F.col("patient_id").isNotNull() & F.col("hospital_id").isNotNull() & F.col("bed_id").isNotNull()
    ).select(
        "patient_id",
        "hospital_id",
        "bed_id",
        F.unix_micros("admission_time").alias("a"),
        F.unix_micros("discharge_time").alias("d"),
    )
    expected = _components_brute_force(occ.collect())
    got = {tuple(r) for r in batch.bed_sharing_components(spark, folder).collect()}
    assert got == expected


def test_bed_sharing_components_small(spark, small_dir):
    _check_components(spark, small_dir)


def test_bed_sharing_components_medium(spark, medium_dir):
    _check_components(spark, medium_dir)


def test_size_estimates_stay_small_over_rounds_of_components(spark, capsys):
    edges = spark.range(1, 40).selectExpr("id AS src", "id + 1 AS dst")
    labels = stay_ops.connected_components(edges)
    assert [r.component for r in labels.select("component").distinct().collect()] == [1]
    labels.explain(mode="cost")
    told = capsys.readouterr().out
    assert "sizeInBytes=" in told and "E+" not in told


def test_minima_of_hubs_and_other_nodes_reach_their_neighbours(spark):
    rows = [(1, v) for v in range(2, 30)] + [(5, 6), (7, 8), (7, 9)]
    ends = spark.createDataFrame(rows, "u long, v long")
    minima = ends.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("_n"))
    found = stay_ops._with_minimum(ends, minima, hub_edges=2).collect()
    assert sorted((r.v, r.m) for r in found) == sorted((v, {1: 2, 5: 6, 7: 8}[u]) for u, v in rows)


def test_connected_components_of_a_chain(spark):
    # A made-up path graph p0 - p1 - ... - p40: many rounds of label spreading
    # for a naive method, a few for large-star / small-star.
    edges = spark.createDataFrame(
        [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(40)] + [("x", "y")], "src string, dst string"
    )
    labels = {r.node: r.component for r in stay_ops.connected_components(edges).collect()}
    assert all(labels[f"p{i:02d}"] == "p00" for i in range(41))
    assert labels["x"] == "x" and labels["y"] == "x"


def test_approx_percentiles_within_tolerance(spark, medium_dir):
    exact = {r.department: r for r in batch.los_percentiles_exact(spark, medium_dir).collect()}
    approx = {r.department: r for r in batch.approx_los_percentiles(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    facts = batch._dept_facts(spark, medium_dir).where(F.col("length_of_stay_hours").isNotNull())
    values = {}
    for r in facts.select("department", "length_of_stay_hours").collect():
        values.setdefault(r.department, []).append(r.length_of_stay_hours)
    for dept, row in approx.items():
        v = sorted(values[dept])
        n = len(v)
        assert row.stays == exact[dept].stays == n
        for q, got in ((50, row.p50_hours), (90, row.p90_hours), (99, row.p99_hours)):
            target = -(-q * n // 100)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions, (dept, q)
            assert min(abs(p - target) for p in positions) <= 0.01 * n
    again = {r.department: tuple(r) for r in batch.approx_los_percentiles(spark, medium_dir).collect()}
    assert again == {d: tuple(r) for d, r in approx.items()}


def test_approx_distinct_patients_within_five_percent(spark, medium_dir):
    est = batch.approx_distinct_patients_daily(spark, medium_dir)
    st = batch._stays(spark, medium_dir)
    truth = st.groupBy(
        F.col("admission_time").cast("date").alias("d"), "hospital_id"
    ).agg(F.count_distinct("patient_id").alias("n"))
    rows = est.join(
        truth,
        (est["admission_date"] == truth["d"]) & est["hospital_id"].eqNullSafe(truth["hospital_id"]),
    ).collect()
    assert rows
    for r in rows:
        assert abs(r.patients_estimate - r.n) <= 0.05 * r.n
        assert (r.patients_estimate == 0) == (r.n == 0)


def _label_rows(spark, folder):
    feats = model_ops.admission_features(batch._stays(spark, folder))
    return feats.where(model_ops._is_label(F.col("_los")) & F.col("in_holdout")).select(
        "event_seq", "_los"
    )


def test_length_of_stay_model_beats_median(spark, medium_dir):
    preds = models.predict_length_of_stay(spark, medium_dir)
    holdout = _label_rows(spark, medium_dir)
    train = model_ops.admission_features(batch._stays(spark, medium_dir)).where(
        model_ops._is_label(F.col("_los")) & ~F.col("in_holdout")
    )
    median = train.agg(F.percentile("_los", 0.5)).first()[0]
    r = preds.join(holdout, "event_seq").agg(
        F.avg(F.abs(F.col("predicted_hours") - F.col("_los"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("_los"))).alias("base"),
    ).first()
    assert r.mae <= 0.85 * r.base
    assert preds.where(F.col("predicted_hours").isNull() | F.isnan("predicted_hours")).count() == 0


def _plain_stays(spark, count):
    day = "timestamp'2025-01-01'"
    return spark.range(0, count, 1, 2).selectExpr(
        "id AS event_seq", f"{day} AS admission_time", f"{day} + INTERVAL 9 HOURS AS discharge_time",
        "'icu' AS department", "'f' AS gender", "1 AS hospital_id", "40 AS age",
    )


def test_training_rows_are_dealt_over_enough_tasks(spark):
    rows = _plain_stays(spark, 1000)
    feats = model_ops._materialised_features(rows, task_rows=50)
    sizes = [len(part) for part in feats.rdd.glom().collect()]
    assert len(sizes) == 20 and sum(sizes) == 1000 and max(sizes) < 100
    assert model_ops._materialised_features(rows).rdd.getNumPartitions() == 2


def test_a_training_task_reads_a_bounded_number_of_rows(spark):
    feats = model_ops._materialised_features(_plain_stays(spark, 450_000))
    sizes = [r["count"] for r in feats.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 450_000 and max(sizes) < 110_000


def test_overstay_model_auc(spark, medium_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = models.predict_overstay(spark, medium_dir)
    holdout = _label_rows(spark, medium_dir).withColumn(
        "label", (F.col("_los") > 50).cast("double")
    )
    joined = scores.join(holdout, "event_seq")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="overstay_probability", labelCol="label"
    ).evaluate(joined)
    assert auc >= 0.75
    bounds = scores.agg(F.min("overstay_probability"), F.max("overstay_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_forecast_covers_next_week(spark, small_dir):
    out = models.forecast_daily_admissions(spark, small_dir)
    rows = out.collect()
    assert rows and all(r.predicted_admissions >= 0 for r in rows)
    assert sorted({r.forecast_date for r in rows})[0].isoformat() == "2025-03-30"
    assert len({r.forecast_date for r in rows}) == 7


def test_forecast_on_a_held_out_week(spark, medium_dir):
    import datetime as _dt

    from stay_analytics.functions.columns import utc_date

    st = batch._stays(spark, medium_dir)
    cut = _dt.datetime(2025, 3, 23, tzinfo=_dt.timezone.utc)
    predicted = model_ops.forecast_daily_admissions(st, cut, history_days=14)
    actual = st.where(
        (F.col("admission_time") >= F.lit(cut)) & (F.col("admission_time") < F.lit(cut + _dt.timedelta(days=7)))
    ).groupBy("hospital_id", "department", utc_date("admission_time").alias("forecast_date")).agg(
        F.count(F.lit(1)).alias("actual")
    )
    joined = predicted.join(
        actual,
        predicted["hospital_id"].eqNullSafe(actual["hospital_id"])
        & predicted["department"].eqNullSafe(actual["department"])
        & (predicted["forecast_date"] == actual["forecast_date"]),
        "left",
    ).select(F.col("predicted_admissions").alias("p"), F.coalesce(F.col("actual"), F.lit(0)).alias("a"))
    r = joined.agg(
        F.avg(F.abs(F.col("p") - F.col("a"))).alias("mae"),
        F.avg(F.col("a")).alias("zero_mae"),
        F.sum("p").alias("p"),
        F.sum("a").alias("a"),
    ).first()
    assert r.mae < r.zero_mae
    assert abs(r.p - r.a) <= 0.25 * r.a


def test_scans_do_not_depend_on_the_ranges(spark, small_dir):
    st = batch._stays(spark, small_dir).checkpoint()
    variants = [{"ranges": 1}, {"ranges": 7}, {"ranges": 60}, {}]

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    for op in (stay_ops.readmissions, stay_ops.bed_conflicts, stay_ops.bed_turnaround, stay_ops.bed_clusters):
        results = [rows(op(st, **v)) for v in variants]
        assert results[0], op.__name__
        assert all(r == results[0] for r in results), op.__name__


def test_tied_stays_of_one_patient_are_scanned_in_order(spark):
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("busy", seq, start, start) for seq in range(3000)]
    frame = spark.createDataFrame(
        rows, "patient_id string, event_seq long, admission_time timestamp, discharge_time timestamp"
    )
    cut = stay_ops.with_scan_ranges(frame, ["patient_id"], ["admission_time", "event_seq"], 12)
    assert cut.groupBy("_b").count().agg(F.max("count")).first()[0] < 1000
    found = {r.event_seq: r.previous_event_seq for r in stay_ops.readmissions(frame, ranges=12).collect()}
    assert found == {seq: seq - 1 for seq in range(1, 3000)}


def test_offset_gaps_do_not_depend_on_block_size(spark, small_dir):
    from stay_analytics.operators import quality
    from stay_analytics.sources.tables import read_admission_messages

    messages = read_admission_messages(spark, small_dir)
    # Made-up extra offsets far beyond the data, to create gaps across blocks.
    extra = spark.createDataFrame(
        [(1, 0, 5000, None, None), (2, 0, 5003, None, None), (3, 1, 2**21 + 7, None, None)],
        messages.schema,
    )
    both = messages.unionByName(extra)
    results = [
        sorted(map(tuple, quality.offset_gaps(both, block=b).collect()))
        for b in (1, 2, 7, 1 << 20)
    ]
    assert all(r == results[0] for r in results)
    assert (0, 5001, 5002, 2) in results[0]


def test_approx_percentiles_do_not_depend_on_partitioning(spark, medium_dir):
    facts = batch._dept_facts(spark, medium_dir)
    results = []
    for n, seed in ((1, 0), (8, 1), (64, 2)):
        shuffled = facts.orderBy(F.rand(seed)).repartition(n)
        results.append(sorted(map(tuple, kpis.approx_los_percentiles(shuffled).collect()), key=repr))
    assert all(r == results[0] for r in results)


@settings(max_examples=5, deadline=None)
@given(st.dictionaries(st.integers(0, 3), st.sets(st.integers(0, 40), min_size=1, max_size=15), min_size=1))
def test_offset_gaps_match_brute_force(spark, offsets):
    from stay_analytics import schemas
    from stay_analytics.operators import quality

    # Made-up partitions and offsets; every offset delivered twice.
    rows = [(o, p, o, None, None) for p, offs in offsets.items() for o in offs for _ in range(2)]
    df = spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)
    for block in (1, 4, 1 << 20):
        got = sorted(map(tuple, quality.offset_gaps(df, block=block).collect()))
        want = []
        for p, offs in offsets.items():
            present = sorted(offs)
            for lo, hi in zip(present, present[1:]):
                if hi > lo + 1:
                    want.append((p, lo + 1, hi - 1, hi - lo - 1))
        assert got == sorted(want), block
