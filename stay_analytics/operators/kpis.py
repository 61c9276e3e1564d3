"""KPI views over the gold star, and stay reports built on the same joins.

Facts join patient versions on ``patient_sk`` (no ``is_current`` filter, as
the views always did) and departments on ``department_sk``; facts with a
NULL or unknown key drop out.  Gender and department compare exactly and
NULL is a group of its own.  Both joins are plain equi-joins: Catalyst
broadcasts a side only when its measured size is under the broadcast
threshold (adaptive execution re-checks at run time) and shuffles otherwise,
so the patient join stays a sort-merge join as both sides grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics import schemas

# A stay longer than this many hours is an overstay.
OVERSTAY_HOURS = 50


def patient_star(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Facts with the attributes of their patient version (inner join)."""
    p = patients.select(
        F.col("surrogate_key").alias("patient_sk"),
        "patient_id",
        "gender",
        "age",
    )
    return facts.join(p, "patient_sk", "inner")


def full_star(facts: DataFrame, patients: DataFrame, departments: DataFrame) -> DataFrame:
    """Facts with patient and department attributes (inner joins)."""
    d = departments.select(
        F.col("surrogate_key").alias("department_sk"), "department", "hospital_id"
    )
    return patient_star(facts, patients).join(d, "department_sk", "inner")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast(T.DoubleType()), den.cast(T.DoubleType()))


def _active() -> Column:
    return F.col("is_currently_admitted")


def bed_occupancy(star: DataFrame) -> DataFrame:
    """Per gender: 100 x active stays holding a bed / stays holding a bed."""
    has_bed = F.col("bed_id").isNotNull()
    return star.groupBy("gender").agg(
        (
            F.lit(100.0)
            * _ratio(F.count(F.when(has_bed & _active(), 1)), F.count(F.when(has_bed, 1)))
        ).alias("bed_occupancy_percent")
    )


def bed_turnover_rate(star: DataFrame) -> DataFrame:
    """Per gender: distinct stays / distinct beds (beds pooled across hospitals)."""
    return star.groupBy("gender").agg(
        _ratio(F.count_distinct("fact_record_id"), F.count_distinct("bed_id")).alias(
            "bed_turnover_rate"
        )
    )


def patient_demographics(star: DataFrame) -> DataFrame:
    """Per gender: stays still admitted; genders with none show 0."""
    return star.groupBy("gender").agg(
        F.count(F.when(_active(), F.col("fact_record_id"))).alias("total_patients")
    )


def avg_treatment_duration(star: DataFrame) -> DataFrame:
    """Per department and gender: mean length of stay in hours.

    Negative and unfinished stays are included; NULL stays are skipped.
    """
    return star.groupBy("department", "gender").agg(
        F.avg("length_of_stay_hours").alias("avg_treatment_duration")
    )


def treatment_duration_summary(star: DataFrame) -> DataFrame:
    """The mean length of stay, published under a second report name."""
    return avg_treatment_duration(star)


def patient_volume_trend(star: DataFrame) -> DataFrame:
    """Per admission day and gender: distinct stays; empty days are absent."""
    return star.groupBy("admission_date", "gender").agg(
        F.count_distinct("fact_record_id").alias("patient_count")
    )


def department_inflow(star: DataFrame) -> DataFrame:
    """Per department and gender: stays still admitted, zeros kept."""
    return star.groupBy("department", "gender").agg(
        F.count(F.when(_active(), F.col("fact_record_id"))).alias("patient_count")
    )


def overstays(star: DataFrame, hours: float = OVERSTAY_HOURS) -> DataFrame:
    """Stays strictly longer than ``hours``; NULL stays are out."""
    return star.where(F.col("length_of_stay_hours") > F.lit(float(hours)))


def overstay_patients(star: DataFrame, hours: float = OVERSTAY_HOURS) -> DataFrame:
    """Per department and gender: overstays, active or not; zero groups absent."""
    return overstays(star, hours).groupBy("department", "gender").agg(
        F.count("fact_record_id").alias("overstay_count")
    )


def overstay_stays(star: DataFrame, hours: float = OVERSTAY_HOURS) -> DataFrame:
    """Each overstay with its department, hospital and patient gender."""
    return overstays(star, hours).select(
        "fact_record_id",
        "department",
        "hospital_id",
        "gender",
        "admission_time",
        "length_of_stay_hours",
        "is_currently_admitted",
    )


def stay_report_wide(star: DataFrame) -> DataFrame:
    """Every joined fact with its patient and department attributes."""
    return star.select(
        *schemas.FACT_COLUMNS, "patient_id", "gender", "age", "department", "hospital_id"
    )


def bed_occupancy_by_hospital(star: DataFrame) -> DataFrame:
    """Per hospital and department: occupancy share and distinct beds in use."""
    has_bed = F.col("bed_id").isNotNull()
    return star.groupBy("hospital_id", "department").agg(
        (
            F.lit(100.0)
            * _ratio(F.count(F.when(has_bed & _active(), 1)), F.count(F.when(has_bed, 1)))
        ).alias("occupancy_percent"),
        F.count_distinct(F.when(_active(), F.col("bed_id"))).alias("beds_in_use"),
    )


# Length-of-stay bands: (label, lower bound included, upper bound excluded).
LOS_BANDS = [
    ("negative", None, 0.0),
    ("0-4", 0.0, 4.0),
    ("4-12", 4.0, 12.0),
    ("12-24", 12.0, 24.0),
    ("24-48", 24.0, 48.0),
    ("48-72", 48.0, 72.0),
    ("72-168", 72.0, 168.0),
    ("168+", 168.0, None),
]


def los_band(los: Column) -> Column:
    """The band label of a length of stay; ``unknown`` for NULL."""
    expr = F.when(los.isNull(), F.lit("unknown"))
    for label, lo, hi in LOS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (los >= F.lit(lo))
        if hi is not None:
            cond = cond & (los < F.lit(hi))
        expr = expr.when(cond, F.lit(label))
    return expr


def los_histogram(dept_facts: DataFrame) -> DataFrame:
    """Per department and band: number of stays."""
    return dept_facts.groupBy(
        "department", los_band(F.col("length_of_stay_hours")).alias("band")
    ).agg(F.count(F.lit(1)).alias("stays"))


def department_facts(facts: DataFrame, departments: DataFrame) -> DataFrame:
    """Facts with their department name (inner join on the key)."""
    d = departments.select(F.col("surrogate_key").alias("department_sk"), "department")
    return facts.join(d, "department_sk", "inner")


# Percentiles reported, in percent.
PERCENTILES = (50, 90, 99)


def los_percentiles_exact(dept_facts: DataFrame) -> DataFrame:
    """Per department: exact 50th, 90th and 99th percentile of stay length.

    The q-th percentile of n values is the value at position ceil(q n) in
    ascending order.  Values are first counted per (department, value), a
    pre-aggregated shuffle, so the ranking window only sees distinct values
    and a department holding most of the rows is no harder than the others.
    """
    vals = dept_facts.where(F.col("length_of_stay_hours").isNotNull())
    counts = vals.groupBy("department", F.col("length_of_stay_hours").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    w = Window.partitionBy("department").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = Window.partitionBy("department")
    ranked = counts.withColumns(
        {"cum": F.sum("c").over(w), "n": F.sum("c").over(total)}
    )
    aggs = [F.first("n").alias("stays")]
    for p in PERCENTILES:
        # Integer ceil(p n / 100), free of floating-point rounding.
        target = F.floor((F.col("n") * F.lit(p) + F.lit(99)) / F.lit(100))
        hit = F.when(F.col("cum") >= target, F.col("v"))
        aggs.append(F.min(hit).alias(f"p{p}_hours"))
    return ranked.groupBy("department").agg(*aggs).select(
        "department",
        F.col("stays").cast(T.LongType()),
        *[F.col(f"p{p}_hours") for p in PERCENTILES],
    )


def approx_los_percentiles(dept_facts: DataFrame) -> DataFrame:
    """Per department: repeatable 50th, 90th and 99th percentile of stay length.

    Mergeable quantile summaries depend on the order in which a cluster merges
    them.  Stay lengths are whole seconds, so a department has few distinct ones;
    ranking their counts costs no more and gives the same values on every run.
    """
    return los_percentiles_exact(dept_facts)


VIEW_PREFIX = "vw_healthcare_"

# The eight KPI views, in the order they are published.
KPI_VIEWS = [
    "bed_occupancy",
    "bed_turnover_rate",
    "patient_demographics",
    "avg_treatment_duration",
    "patient_volume_trend",
    "department_inflow",
    "overstay_patients",
    "treatment_duration_summary",
]


def kpi_frames(facts: DataFrame, patients: DataFrame, departments: DataFrame) -> dict[str, DataFrame]:
    """The eight KPI results over one star, by view name (without prefix)."""
    ps = patient_star(facts, patients)
    fs = full_star(facts, patients, departments)
    return {
        "bed_occupancy": bed_occupancy(ps),
        "bed_turnover_rate": bed_turnover_rate(ps),
        "patient_demographics": patient_demographics(ps),
        "avg_treatment_duration": avg_treatment_duration(fs),
        "patient_volume_trend": patient_volume_trend(ps),
        "department_inflow": department_inflow(fs),
        "overstay_patients": overstay_patients(fs),
        "treatment_duration_summary": treatment_duration_summary(fs),
    }
