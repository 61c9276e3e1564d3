"""Readmission model: running counts equal brute force, and held-out stays are ranked well."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stay_analytics.operators.stays import events_before
from stay_analytics.plans import models


def test_events_before_equals_counting_pairs(spark):
    draw = random.Random(5)
    events = [(draw.choice("aaab"), draw.randrange(9)) for _ in range(200)]
    asked = [(draw.choice("aabc"), draw.randrange(-1, 11), i) for i in range(90)]
    got = events_before(
        spark.createDataFrame(events, "key string, at long"), spark.createDataFrame(asked, "key string, at long, number long"), ranges=7
    )
    want = {i: sum(k == key and at < t for k, at in events) for key, t, i in asked}
    assert {r.number: r.n_before for r in got.collect()} == want


def test_readmission_model_ranks_the_held_out_week(spark, medium_dir):
    scores = models.predict_readmission(spark, medium_dir).checkpoint()
    assert scores.where("readmission_probability BETWEEN 0 AND 1").count() == scores.select("event_seq").distinct().count() == scores.count()
    again = models.predict_readmission(spark, medium_dir)
    assert scores.exceptAll(again).isEmpty()
    silver = models.persons_with_arrival(spark, medium_dir).select("event_seq", "patient_id", "admission_time", "discharge_time").checkpoint()
    others = silver.select(F.col("event_seq").alias("other"), "patient_id", F.col("admission_time").alias("start"))
    back = F.col("start").between(F.col("discharge_time"), F.col("discharge_time") + F.expr("INTERVAL 168 HOURS"))
    returned = silver.join(others, "patient_id").where(back & (F.col("other") != F.col("event_seq"))).select("event_seq").distinct()
    held = scores.where("in_holdout").join(returned.withColumn("y", F.lit(1)), "event_seq", "left").fillna(0, ["y"]).toPandas()
    rank, good = held["readmission_probability"].rank(), held["y"] == 1
    auc = (rank[good].mean() - (good.sum() + 1) / 2) / (~good).sum()
    assert len(held) > 500 and auc >= 0.65, auc
