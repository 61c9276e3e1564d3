"""Models learned at admission time: length of stay, overstay risk, volumes.

Features are known when a patient is admitted: department, hospital, age,
gender and the hour of admission; never the discharge.  Training and scoring
run as Spark ML pipelines, so both scale with the cluster, and a fixed seed
makes them repeatable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics.functions.columns import as_timestamp, hours_between, utc_date
from stay_analytics.operators.stays import events_before
from stay_analytics.sources.storage import ensure_checkpoint_dir

# Stays used as labels: a known length between these bounds, in hours.
LABEL_MIN_HOURS = 0.0
LABEL_MAX_HOURS = 1000.0

# A stay longer than this many hours is an overstay.
OVERSTAY_HOURS = 50.0

# Rows whose event_seq is divisible by this are held out from training.
HOLDOUT_MODULUS = 10

SEED = 42

# Training keeps about 800 bytes of each row in memory, and a task reads all of its rows in every pass.
TASK_ROWS = 100_000

_MICROS_PER_HOUR = 3_600_000_000


def admission_features(stays: DataFrame) -> DataFrame:
    """Stays with the numeric and categorical inputs of the models.

    Missing values become their own category (strings) or -1 (numbers), so
    every stay is scored.
    """
    hour = (F.floor(F.unix_micros("admission_time") / F.lit(_MICROS_PER_HOUR)) % 24).cast(
        T.DoubleType()
    )
    return stays.select(
        "*",
        F.coalesce(F.col("department"), F.lit("<null>")).alias("_f_department"),
        F.coalesce(F.col("gender"), F.lit("<null>")).alias("_f_gender"),
        F.coalesce(F.col("hospital_id").cast(T.StringType()), F.lit("<null>")).alias("_f_hospital"),
        F.coalesce(F.col("age").cast(T.DoubleType()), F.lit(-1.0)).alias("_f_age"),
        hour.alias("_f_hour"),
        hours_between("admission_time", "discharge_time").alias("_los"),
        (F.col("event_seq") % F.lit(HOLDOUT_MODULUS) == 0).alias("in_holdout"),
    )


def _materialised_features(stays: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Model inputs of the scored stays, written once to the checkpoint folder.

    Training passes over the data many times; reading the small feature
    table instead of re-parsing the raw messages each time keeps every pass
    cheap, and the reliable checkpoint survives the loss of an executor.
    Where its partitions hold more than ``task_rows`` rows each on average,
    the table is dealt over more of them, in a fixed order.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    cols = ["event_seq", "admission_time", "discharge_time", "department", "gender", "hospital_id", "age"]
    feats = admission_features(
        stays.where(F.col("admission_time").isNotNull()).select(*cols)
    )
    feats = feats.checkpoint()
    parts = -(-feats.count() // task_rows)
    if parts <= feats.rdd.getNumPartitions():
        return feats
    return feats.repartition(parts, "event_seq").sortWithinPartitions("event_seq").checkpoint()


def _is_label(los: Column) -> Column:
    return los.isNotNull() & (los >= F.lit(LABEL_MIN_HOURS)) & (los <= F.lit(LABEL_MAX_HOURS))


def _feature_stages() -> list:
    cats = ["_f_department", "_f_gender", "_f_hospital"]
    indexer = StringIndexer(
        inputCols=cats,
        outputCols=[c + "_i" for c in cats],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[c + "_i" for c in cats],
        outputCols=[c + "_v" for c in cats],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[c + "_v" for c in cats] + ["_f_age", "_f_hour"],
        outputCol="_features",
    )
    return [indexer, encoder, assembler]


def predict_length_of_stay(stays: DataFrame, max_iter: int = 20, max_depth: int = 5) -> DataFrame:
    """Predicted hours for every stay with an admission time.

    Gradient-boosted trees with absolute-error loss (the median is its best
    constant) learn from label stays outside the holdout.
    """
    feats = _materialised_features(stays)
    train = feats.where(_is_label(F.col("_los")) & ~F.col("in_holdout"))
    gbt = GBTRegressor(
        featuresCol="_features",
        labelCol="_los",
        predictionCol="_pred",
        lossType="absolute",
        maxIter=max_iter,
        maxDepth=max_depth,
        seed=SEED,
    )
    model = Pipeline(stages=[*_feature_stages(), gbt]).fit(train)
    return model.transform(feats).select(
        "event_seq",
        F.coalesce(F.col("_pred"), F.lit(0.0)).alias("predicted_hours"),
        "in_holdout",
    )


def predict_overstay(stays: DataFrame, max_iter: int = 20, max_depth: int = 5) -> DataFrame:
    """Probability that each stay with an admission time exceeds 50 hours."""
    feats = _materialised_features(stays).withColumn(
        "_label", (F.col("_los") > F.lit(OVERSTAY_HOURS)).cast(T.DoubleType())
    )
    train = feats.where(_is_label(F.col("_los")) & ~F.col("in_holdout"))
    gbt = GBTClassifier(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_pred",
        maxIter=max_iter,
        maxDepth=max_depth,
        seed=SEED,
    )
    gbt.setProbabilityCol("_prob").setRawPredictionCol("_raw")
    model = Pipeline(stages=[*_feature_stages(), gbt]).fit(train)
    return model.transform(feats).select(
        "event_seq",
        vector_to_array("_prob")[1].alias("overstay_probability"),
        "in_holdout",
    )


# A patient is readmitted when a stay starts at most this many hours after the discharge.
RETURN_HOURS = 168


def predict_readmission(stays: DataFrame, as_of: _dt.datetime, learn_until: _dt.datetime, ranges: int | None = None) -> DataFrame:
    """Chance that a patient comes back within seven days, for every stay discharged by ``as_of``.

    ``stays`` has the ``arrival_ts`` of each message.  A stay is scored from its own
    message and the number of the patient's other messages that arrived before its
    discharge.  The model learns from messages that arrived before ``learn_until``
    and, of those, from stays whose seven days were over by then.  Leave out ids
    that stand for many patients.

    The features are small whole numbers, so the stays to learn from fold into a
    table of bounded size; fitted in a fixed order, it gives the same model each run.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    cut, window = as_timestamp(learn_until), F.expr(f"INTERVAL {RETURN_HOURS} HOURS")
    known = stays.where(F.col("patient_id").isNotNull()).select(
        "event_seq", "patient_id", "age", "admission_time", "discharge_time", "arrival_ts"
    ).checkpoint()
    scored = known.where(F.col("discharge_time").between(F.col("admission_time"), as_timestamp(as_of)))
    learnt = scored.where((F.col("arrival_ts") < cut) & (F.col("discharge_time") + window < cut))

    def key(line: str) -> Column:
        return F.struct("patient_id", F.lit(line).alias("line")).alias("key")

    def ask(rows: DataFrame, line: str, at: Column, name: str) -> DataFrame:
        return rows.select(key(line), at.alias("at"), "event_seq", F.lit(name).alias("_asked"))

    events = known.select(key("arrival"), F.col("arrival_ts").alias("at")).unionByName(
        known.where(F.col("arrival_ts") < cut).select(key("admission"), F.col("admission_time").alias("at"))
    )
    end = F.col("discharge_time")
    asked = (
        ask(scored, "arrival", end, "earlier")
        .unionByName(ask(learnt, "admission", end, "started"))
        .unionByName(ask(learnt, "admission", end + window + F.expr("INTERVAL 1 MICROSECOND"), "returned"))
    )
    counts = events_before(events, asked, ranges).groupBy("event_seq").agg(
        *[F.max(F.when(F.col("_asked") == name, F.col("n_before"))).alias(f"_{name}") for name in ("earlier", "started", "returned")]
    )
    # The stay's own message is no other one.
    others = F.col("_earlier") - (F.col("arrival_ts") < end).cast("int")
    starts_at_end = (F.col("admission_time") == end).cast("int")
    features = {
        "_f_others": F.floor(F.log2(others + 1) * 4),
        "_f_days": F.least(F.floor((F.unix_micros(end) - F.unix_micros("admission_time")) / (24 * _MICROS_PER_HOUR)), F.lit(30)),
        "_f_age": F.coalesce(F.least(F.greatest(F.floor(F.col("age") / 10), F.lit(0)), F.lit(10)), F.lit(-1)),
    }
    table = scored.join(counts, "event_seq").select(
        "event_seq",
        "discharge_time",
        *[c.cast("double").alias(name) for name, c in features.items()],
        (F.col("_returned") - F.col("_started") - starts_at_end > 0).cast("double").alias("_label"),
    ).checkpoint()
    inputs = [*features, "_label"]
    folded = table.where(F.col("_label").isNotNull()).groupBy(*inputs).agg(F.count("*").cast("double").alias("_weight"))
    train = folded.repartition(1).sortWithinPartitions(*inputs).checkpoint()
    in_holdout = (end >= cut) & (end < cut + window)
    labels = [r[0] for r in train.select("_label").distinct().collect()]
    if len(labels) < 2:  # nothing to tell apart
        return table.select("event_seq", F.lit(labels[0] if labels else 0.5).alias("readmission_probability"), in_holdout.alias("in_holdout"))
    fit = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", regParam=1e-4, probabilityCol="_prob")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_features"), fit]).fit(train)
    return model.transform(table).select(
        "event_seq", vector_to_array("_prob")[1].alias("readmission_probability"), in_holdout.alias("in_holdout")
    )


# Forecast: weekday profile over the last FORECAST_HISTORY_DAYS days.
FORECAST_HISTORY_DAYS = 28
FORECAST_HORIZON_DAYS = 7


def forecast_daily_admissions(
    stays: DataFrame,
    as_of: _dt.datetime,
    history_days: int = FORECAST_HISTORY_DAYS,
    horizon_days: int = FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Expected admissions per hospital and department for the days from ``as_of``.

    Seasonal average: for each group and weekday, the mean daily admissions
    over the ``history_days`` complete UTC days before the day of
    ``as_of`` (days without admissions count as zero), applied to the
    ``horizon_days`` days starting on that day.  Admissions at or after
    ``as_of`` (clamped future times among them) are not history.  Per-day
    counts are aggregated first, so the model only sees one row per group
    and day.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    first_day = as_of.astimezone(_dt.timezone.utc).date()
    start = first_day - _dt.timedelta(days=history_days)
    daily = (
        stays.where(F.col("admission_time") < as_timestamp(as_of))
        .select("hospital_id", "department", utc_date("admission_time").alias("day"))
        .where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(first_day)))
        .groupBy("hospital_id", "department", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weekday_sum = daily.groupBy(
        "hospital_id", "department", F.dayofweek("day").alias("weekday")
    ).agg(F.sum("n").alias("total"))
    future = daily.select("hospital_id", "department").distinct().select(
        "hospital_id",
        "department",
        F.explode(
            F.sequence(
                F.lit(first_day), F.lit(first_day + _dt.timedelta(days=horizon_days - 1))
            )
        ).alias("forecast_date"),
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    weeks = history_days / 7.0
    return future.join(
        weekday_sum,
        future["hospital_id"].eqNullSafe(weekday_sum["hospital_id"])
        & future["department"].eqNullSafe(weekday_sum["department"])
        & (future["weekday"] == weekday_sum["weekday"]),
        "left",
    ).select(
        future["hospital_id"],
        future["department"],
        "forecast_date",
        (F.coalesce(weekday_sum["total"], F.lit(0)) / F.lit(weeks)).alias("predicted_admissions"),
    )
