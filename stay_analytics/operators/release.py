"""Stay data for people who must not learn who the patients are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fewer distinct patients than these in a group could be singled out.
LEAST_PATIENTS = 5


def keyed_code(value: Column, secret: str) -> Column:
    """A code that is equal for equal values and can't be worked out without the secret; NULL for NULL.

    The secret is part of the query plan, so keep event logs of such runs private.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}|"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|"), inner), 256)


def deidentified_stays(stays: DataFrame, secret: str, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """Coded patients with coarse values, without groups of fewer than ``least_patients``.

    ``stays`` has the columns of the wide stay report.  A group is a gender, age
    band and department, NULL being a value of its own; rows without a patient id
    are released with their group, but don't count towards its size.
    """
    age = F.col("age")
    band = F.when(age >= 0, F.least(F.floor(age / 10) * 10, F.lit(90))).cast("int")
    coarse = stays.select(
        "patient_id",
        "gender",
        band.alias("age_band"),
        "department",
        F.floor(F.col("length_of_stay_hours") / 24).cast("int").alias("stay_days"),
    )
    group = ["gender", "age_band", "department"]
    patients = coarse.groupBy(*group).agg(F.count_distinct("patient_id").alias("patients"))
    large = patients.where(F.col("patients") >= least_patients).select(*[F.col(c).alias(f"_{c}") for c in group])
    same = [coarse[c].eqNullSafe(large[f"_{c}"]) for c in group]
    return coarse.join(large, same, "left_semi").select(
        keyed_code(F.col("patient_id"), secret).alias("patient_code"), *group, "stay_days"
    )
