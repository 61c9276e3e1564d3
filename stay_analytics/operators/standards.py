"""Silver values in one spelling and inside their valid ranges.

Repair (:mod:`stay_analytics.operators.cleaning`) changes only what would stop a
load; standardising goes further, for users who compare and group values.  A value
that means nothing becomes NULL, and ``rejected`` names its column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stay_analytics import schemas
from stay_analytics.functions.columns import trimmed

#: Accepted spellings of a gender, in lower case.
GENDERS = {"male": "Male", "m": "Male", "female": "Female", "f": "Female"}
DEPARTMENTS = ("Emergency", "Surgery", "ICU", "Pediatrics", "Maternity", "Oncology", "Cardiology")
#: Least and greatest valid value of each number.
RANGES = {"age": (1, 100), "bed_id": (1, 500), "hospital_id": (1, 7)}


def _named(text: Column, names: dict[str, str]) -> Column:
    """The name that ``names`` gives the text without outer white space, whatever its letter case."""
    folded = F.lower(trimmed(text))
    spelling = F.create_map(*[F.lit(part) for item in names.items() for part in item])
    return F.element_at(spelling, folded)


def standard_department(department: Column) -> Column:
    """The department in its one spelling, or NULL for any other name."""
    return _named(department, {name.lower(): name for name in DEPARTMENTS})


def standardise(silver: DataFrame) -> DataFrame:
    """Silver rows with valid values only, and the names of the columns that lost one.

    Patient ids are trimmed and in lower case.  Standardising the result again
    changes no value.
    """
    valid = {
        "gender": _named(F.col("gender"), GENDERS),
        "department": standard_department(F.col("department")),
        **{c: F.when(F.col(c).between(*ends), F.col(c)) for c, ends in RANGES.items()},
    }
    lost = [F.when(F.col(c).isNotNull() & valid[c].isNull(), F.lit(c)) for c in schemas.SILVER_COLUMNS if c in valid]
    values = valid | {"patient_id": F.lower(trimmed(F.col("patient_id")))}
    return silver.select(
        *[values.get(c, F.col(c)).alias(c) for c in schemas.SILVER_COLUMNS],
        F.array_compact(F.array(*lost)).alias("rejected"),
    )
