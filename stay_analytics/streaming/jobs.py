"""Streaming jobs over the admission message stream.

Each ``start_*`` function builds one streaming query from its source to its
sink and returns the running :class:`StreamingQuery`.  Every query has its
own checkpoint, so after a stop it resumes with the first unprocessed input:
file sinks commit each micro-batch exactly once, and ``foreachBatch`` sinks
write idempotent new table versions, so a replayed micro-batch changes
nothing.  With ``available_now`` a query drains what is available and stops,
which suits scheduled runs.

The functions of ``(spark, folder)`` at the end run a pipeline over the
messages of a folder into a fresh run folder and return what it produced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stay_analytics import schemas
from stay_analytics.functions.columns import hours_between
from stay_analytics.operators import cleaning, kpis, modelling, quality, stays
from stay_analytics.plans import gold
from stay_analytics.sources.appended import AppendedTable
from stay_analytics.sources.parts import PartTable
from stay_analytics.sources.storage import (
    new_run_dir,
    overwrite_table,
    read_table,
    upsert_table,
)
from stay_analytics.sources.streams import (
    append_stream,
    read_message_stream,
    read_table_stream,
)
from stay_analytics.sources.tables import read_star, table_path

AS_OF = schemas.AS_OF_DEFAULT

# Copies of a payload are recognised within this delay on arrival time.
DEDUP_DELAY = "72 hours"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


# Bronze and silver ------------------------------------------------------------


def start_ingest(
    messages: DataFrame,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land messages unchanged in bronze: id, arrival time and payload text."""
    return append_stream(
        cleaning.decode_payload(messages),
        bronze_path,
        checkpoint,
        available_now=available_now,
        processing_time=processing_time,
    )


def read_bronze_stream(spark: SparkSession, bronze_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(
        spark, bronze_path, schemas.BRONZE_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )


def read_silver_stream(spark: SparkSession, silver_path: str) -> DataFrame:
    return read_table_stream(spark, silver_path, schemas.SILVER_SCHEMA)


def start_clean(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    as_of: _dt.datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    with_ward: bool = False,
) -> StreamingQuery:
    """Parse and repair bronze into silver as a stream.

    Without ``as_of`` each micro-batch clamps future admissions to its
    processing time, as a live feed should; tests pass a fixed time.  With
    ``with_ward`` the silver rows also carry the ``ward`` field newer
    producers send; the query may be restarted with it from the same
    checkpoint, and readers pass :data:`schemas.SILVER_WARD_SCHEMA` so files
    written before and after read back together.
    """
    bronze = read_bronze_stream(spark, bronze_path)
    text = F.col("healthcare_event_payload")
    extra = {"ward": cleaning.ward_field(F.col("_text"), F.col("_obj"))} if with_ward else None
    silver = cleaning.repair(cleaning.parse_fields(bronze, text, ("event_seq",), extra), as_of)
    return append_stream(
        silver,
        silver_path,
        checkpoint,
        available_now=available_now,
        processing_time=processing_time,
    )


def start_clean_appending(
    bronze: DataFrame,
    silver: AppendedTable,
    checkpoint: str,
    as_of: _dt.datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse and repair bronze into a silver table that can be compacted meanwhile.

    The rows are those of :func:`start_clean`.  Call ``silver.compact()`` from time
    to time, also while the stream runs, so that frequent micro-batches do not
    leave the table in many small files; ``silver.read()`` gives its rows.
    """
    cleaned = cleaning.repair(
        cleaning.parse_fields(bronze, F.col("healthcare_event_payload"), ("event_seq",)), as_of
    )
    writer = cleaned.writeStream.option("checkpointLocation", checkpoint).foreachBatch(silver.append)
    return _trigger(writer, available_now, processing_time).start()


def start_dedup(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    delay: str = DEDUP_DELAY,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Drop repeated payloads within ``delay`` on arrival time.

    The watermark follows arrival time, never admission time, so copy state
    is kept only for ``delay`` behind the latest arrival; rows arriving
    later than that may be dropped.  The state holds a digest of each payload;
    NULL payloads are copies of each other, but not of an empty one.
    """
    digest = F.unhex(F.sha2("payload", 256))
    deduped = (
        messages.withColumn("_digest", digest)
        .withWatermark("arrival_ts", delay)
        .dropDuplicatesWithinWatermark(["_digest"])
        .drop("_digest")
    )
    return append_stream(
        deduped, out_path, checkpoint, available_now=available_now, processing_time=processing_time
    )


def _upsert_sink(path: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_table(batch, path, keys)

    return write


def start_hourly_arrivals(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Messages per UTC arrival hour and hospital, updated as windows change.

    No watermark: a late row still updates its hour.  State is one row per
    hour and hospital.
    """
    rows = cleaning.parse_fields(
        messages.withColumn("w", F.window("arrival_ts", "1 hour")),
        cleaning.payload_text("payload"),
        ("w",),
        extra={"_bad": cleaning.reason_of(F.col("_text"), F.col("_obj")).isNotNull()},
    )
    counts = rows.groupBy("w", "hospital_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("_bad").cast(T.LongType())).alias("unreadable"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "hospital_id",
        "messages",
        "unreadable",
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_sink(out_path, ["window_start", "hospital_id"]))
    )
    return _trigger(writer, available_now, processing_time).start()


def start_quality_counts(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    as_of: _dt.datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Daily data-quality counts kept current as messages arrive.

    Two queries share the source: one sums the defect flags per arrival day,
    the other counts distinct message ids per day after streaming
    de-duplication on ``event_seq``.  :func:`read_quality_counts` joins them.
    No row is dropped for lateness, so day counts may be revised until the
    stream ends.  Times are judged at ``as_of`` or, without it, at each
    micro-batch's processing time.
    """
    flags = quality.quality_flags(messages, as_of or F.current_timestamp())
    sums = flags.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.sum(c).alias(c) for c in quality.QUALITY_COUNTS],
    )
    distinct = flags.dropDuplicates(["event_seq"]).groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("distinct_ids")
    )
    out = []
    for name, df in (("sums", sums), ("distinct", distinct)):
        writer = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(_upsert_sink(f"{out_path}/{name}", ["arrival_date"]))
        )
        out.append(_trigger(writer, available_now, processing_time).start())
    return out


def read_quality_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current daily quality counts written by :func:`start_quality_counts`."""
    sums = read_table(spark, f"{out_path}/sums")
    distinct = read_table(spark, f"{out_path}/distinct")
    return sums.join(distinct, "arrival_date", "left").select(
        "arrival_date",
        "messages",
        *quality.QUALITY_COUNTS,
        (F.col("messages") - F.coalesce(F.col("distinct_ids"), F.lit(0))).alias("repeated"),
    )


def start_latest_admissions(
    silver: DataFrame,
    latest_path: str,
    checkpoint: str,
    census_path: str | None = None,
    as_of: _dt.datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each patient's latest admission current by merging every micro-batch.

    The merge takes, per patient, the later of the stored and the new rows
    (a pre-aggregated maximum), so replaying a micro-batch changes nothing.  It
    rewrites only the parts of the table that have patients of the micro-batch;
    :func:`read_latest_admissions` reads the table.  With ``census_path`` the
    inpatient census of the latest rows is written after each merge: a patient
    moved by a newer admission leaves the old group and enters the new one.  The
    census is taken at ``as_of`` or, without it, at the processing time.
    """
    latest = _latest_table(silver.sparkSession, latest_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest.merge(batch, modelling.latest_admissions)
        if census_path is not None:
            at = as_of or _dt.datetime.now(_dt.timezone.utc)
            overwrite_table(stays.census_by_hospital_department(latest.read(), at), census_path)

    writer = silver.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, processing_time).start()


def _latest_table(spark: SparkSession, path: str) -> PartTable:
    return PartTable(spark, path, schemas.SILVER_SCHEMA, ["patient_id"])


def read_latest_admissions(spark: SparkSession, path: str) -> DataFrame:
    """Each patient's latest admission, as :func:`start_latest_admissions` keeps it."""
    return _latest_table(spark, path).read()


def start_bed_board(
    silver: DataFrame,
    board_path: str,
    checkpoint: str,
    as_of: _dt.datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep what is needed to say who lies in which bed, now or later.

    Each micro-batch is merged into a table of the stays that can still hold their
    bed.  When the latest of them ends, the bed falls back to one before it.  Stays
    that ended by ``as_of``, or by the processing time, are dropped, except for the
    latest of each bed.  :func:`read_bed_board` gives the board.
    """
    table = _board_table(silver.sparkSession, board_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        at = as_of or _dt.datetime.now(_dt.timezone.utc)
        on_bed = batch.where(F.col("hospital_id").isNotNull() & F.col("bed_id").isNotNull())
        table.merge(on_bed, lambda rows: stays.may_hold_bed(rows, at))

    writer = silver.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, processing_time).start()


def _board_table(spark: SparkSession, path: str) -> PartTable:
    return PartTable(spark, path, schemas.SILVER_SCHEMA, ["hospital_id", "bed_id"], parts=16)


def read_bed_board(spark: SparkSession, board_path: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every bed at ``as_of`` (by default now): free or taken, by whom, since when and until when."""
    return stays.bed_board(_board_table(spark, board_path).read(), as_of or _dt.datetime.now(_dt.timezone.utc))


def start_overstay_alerts(
    silver: DataFrame,
    alerts_path: str,
    checkpoint: str,
    hours: float = kpis.OVERSTAY_HOURS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """One alert per cleaned message whose recorded stay exceeds ``hours``."""
    los = hours_between("admission_time", "discharge_time")
    alerts = silver.withColumn("length_of_stay_hours", los).where(
        F.col("length_of_stay_hours") > F.lit(float(hours))
    ).select(
        "event_seq",
        "patient_id",
        "hospital_id",
        "department",
        "admission_time",
        "discharge_time",
        "length_of_stay_hours",
    )
    return append_stream(
        alerts, alerts_path, checkpoint, available_now=available_now, processing_time=processing_time
    )


def start_streaming_gold(
    silver_stream: DataFrame,
    silver_path: str,
    gold_root: str,
    checkpoint: str,
    initial_patients: DataFrame | None = None,
    as_of: _dt.datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Refresh the gold star after every micro-batch of cleaned messages.

    Each micro-batch triggers the batch gold job over the committed silver
    table (which already holds the micro-batch), at ``as_of`` or the batch's
    processing time.  The gold job is idempotent, so a replay is harmless.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = as_of or _dt.datetime.now(_dt.timezone.utc)
        silver = read_table(spark, silver_path, schemas.SILVER_SCHEMA)
        gold.refresh_gold(silver, gold_root, at, initial_patients=initial_patients)

    writer = silver_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        refresh
    )
    return _trigger(writer, available_now, processing_time).start()


# Pipelines over a folder of tables ------------------------------------------------


def _await(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def _messages_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_message_stream(spark, table_path(spark, root, "admission_messages"))


def _land_and_clean(spark: SparkSession, root: str, run_dir: str, as_of=AS_OF) -> str:
    """Ingest the folder's messages into bronze and clean them into silver."""
    bronze = f"{run_dir}/bronze"
    silver = f"{run_dir}/silver"
    _await(start_ingest(_messages_stream(spark, root), bronze, f"{run_dir}/_checkpoints/bronze"))
    _await(start_clean(spark, bronze, silver, f"{run_dir}/_checkpoints/silver", as_of=as_of))
    return silver


def ingest_admission_messages(spark: SparkSession, root: str) -> DataFrame:
    """Land the message stream in bronze and return the bronze rows."""
    run_dir = new_run_dir(spark, "ingest")
    bronze = f"{run_dir}/bronze"
    _await(start_ingest(_messages_stream(spark, root), bronze, f"{run_dir}/_checkpoints/bronze"))
    return spark.read.schema(schemas.BRONZE_SCHEMA).parquet(bronze)


def clean_admissions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bronze to silver as a stream; returns the silver rows."""
    run_dir = new_run_dir(spark, "clean-stream")
    silver = _land_and_clean(spark, root, run_dir)
    return spark.read.schema(schemas.SILVER_SCHEMA).parquet(silver)


def evolve_silver_schema(spark: SparkSession, root: str) -> DataFrame:
    """Silver written before and after producers added ``ward``, read back together.

    Messages without a ward are appended with the original silver columns, the
    others with ``ward`` added; the table is read back with one explicit
    all-nullable schema.
    """
    run_dir = new_run_dir(spark, "evolve-silver")
    path = f"{run_dir}/silver"
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
        table_path(spark, root, "admission_messages")
    )
    parsed = cleaning.parse_fields(
        messages,
        cleaning.payload_text("payload"),
        extra={"ward": cleaning.ward_field(F.col("_text"), F.col("_obj"))},
    )
    silver = cleaning.repair(parsed, AS_OF)
    silver.where(F.col("ward").isNull()).drop("ward").write.mode("append").parquet(path)
    silver.where(F.col("ward").isNotNull()).write.mode("append").parquet(path)
    return spark.read.schema(schemas.SILVER_WARD_SCHEMA).parquet(path)


def dedup_admissions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Repeated payloads dropped from the message stream within 72 hours."""
    run_dir = new_run_dir(spark, "dedup-stream")
    out = f"{run_dir}/deduped"
    _await(start_dedup(_messages_stream(spark, root), out, f"{run_dir}/_checkpoints/dedup"))
    return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(out)


def hourly_arrivals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per hour and hospital, maintained by a streaming aggregation."""
    run_dir = new_run_dir(spark, "hourly-arrivals")
    out = f"{run_dir}/hourly"
    _await(start_hourly_arrivals(_messages_stream(spark, root), out, f"{run_dir}/_checkpoints/hourly"))
    return read_table(spark, out)


def quality_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality counts maintained from the message stream."""
    run_dir = new_run_dir(spark, "quality-stream")
    out = f"{run_dir}/quality"
    _await(*start_quality_counts(_messages_stream(spark, root), out, f"{run_dir}/_checkpoints/quality", AS_OF))
    return read_quality_counts(spark, out)


def upsert_latest_admissions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest admission, merged from the cleaned stream."""
    run_dir = new_run_dir(spark, "latest-stream")
    silver = _land_and_clean(spark, root, run_dir)
    latest = f"{run_dir}/latest"
    _await(
        start_latest_admissions(
            read_silver_stream(spark, silver), latest, f"{run_dir}/_checkpoints/latest"
        )
    )
    return read_latest_admissions(spark, latest)


def bed_board_stream(spark: SparkSession, root: str) -> DataFrame:
    """Board of every bed, kept current from the cleaned stream."""
    run_dir = new_run_dir(spark, "bed-board")
    silver = read_silver_stream(spark, _land_and_clean(spark, root, run_dir))
    _await(start_bed_board(silver, f"{run_dir}/board", f"{run_dir}/_checkpoints/board", AS_OF))
    return read_bed_board(spark, f"{run_dir}/board", AS_OF)


def live_census_stream(spark: SparkSession, root: str) -> DataFrame:
    """Inpatients per hospital and department, kept current from the cleaned stream."""
    run_dir = new_run_dir(spark, "census-stream")
    silver = _land_and_clean(spark, root, run_dir)
    census = f"{run_dir}/census"
    _await(
        start_latest_admissions(
            read_silver_stream(spark, silver),
            f"{run_dir}/latest",
            f"{run_dir}/_checkpoints/latest",
            census_path=census,
            as_of=AS_OF,
        )
    )
    return read_table(spark, census)


def overstay_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for cleaned messages whose stay exceeds 50 hours."""
    run_dir = new_run_dir(spark, "overstay-alerts")
    silver = _land_and_clean(spark, root, run_dir)
    alerts = f"{run_dir}/alerts"
    _await(
        start_overstay_alerts(
            read_silver_stream(spark, silver), alerts, f"{run_dir}/_checkpoints/alerts"
        )
    )
    return spark.read.parquet(alerts)


def streaming_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold star refreshed after each micro-batch; returns the fact table."""
    run_dir = new_run_dir(spark, "streaming-gold")
    silver = _land_and_clean(spark, root, run_dir)
    gold_root = f"{run_dir}/gold"
    _await(
        start_streaming_gold(
            read_silver_stream(spark, silver),
            silver,
            gold_root,
            f"{run_dir}/_checkpoints/gold",
            initial_patients=read_star(spark, root)["patients"],
            as_of=AS_OF,
        )
    )
    return gold.read_gold(spark, gold_root)["facts"]


def daily_kpi_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, clean, refresh gold and publish the eight KPI views in one run.

    Returns one row per published view with its row count.
    """
    run_dir = new_run_dir(spark, "daily-kpi")
    silver_path = _land_and_clean(spark, root, run_dir)
    silver = spark.read.schema(schemas.SILVER_SCHEMA).parquet(silver_path)
    gold_root = f"{run_dir}/gold"
    gold.refresh_gold(
        silver, gold_root, AS_OF, initial_patients=read_star(spark, root)["patients"]
    )
    gold.register_gold_tables(spark, gold.gold_paths(gold_root))
    return gold.publish_kpi_sql_views(spark)
