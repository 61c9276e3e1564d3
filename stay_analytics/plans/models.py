"""Model jobs over a folder of tables: train, score and forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics import schemas
from stay_analytics.operators import cleaning, models, stays
from stay_analytics.sources.tables import read_admission_messages

AS_OF = schemas.AS_OF_DEFAULT

# The readmission model learns from messages that arrived before this moment.
LEARN_UNTIL = _dt.datetime(2025, 3, 15, tzinfo=_dt.timezone.utc)


def _stays(spark: SparkSession, root: str) -> DataFrame:
    return stays.stays_from_messages(read_admission_messages(spark, root), AS_OF)


def predict_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Predicted length of stay at admission for every stay."""
    return models.predict_length_of_stay(_stays(spark, root))


def predict_overstay(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a stay longer than 50 hours, scored at admission."""
    return models.predict_overstay(_stays(spark, root))


def persons_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Silver without repeats and unidentified patients, with the arrival of each message."""
    deliveries = cleaning.first_delivery_per_payload(read_admission_messages(spark, root))
    silver = cleaning.clean_messages(deliveries, AS_OF, keep=("event_seq", "arrival_ts"))
    return silver.where(F.col("patient_id") != schemas.UNIDENTIFIED_PATIENT)


def predict_readmission(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a new stay within seven days, scored at discharge; the week from LEARN_UNTIL is held out."""
    return models.predict_readmission(persons_with_arrival(spark, root), AS_OF, LEARN_UNTIL)


def forecast_daily_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Admissions expected per hospital and department for the week from as_of."""
    return models.forecast_daily_admissions(_stays(spark, root), AS_OF)
