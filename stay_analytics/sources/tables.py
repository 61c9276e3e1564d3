"""Table sources and the SQL catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stay_analytics import schemas
from stay_analytics.sources.storage import committed_path, path_exists, read_table


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or ``name``."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    if path_exists(spark, single):
        return single
    return f"{root.rstrip('/')}/{name}"


def read_named_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Committed snapshot of table ``name`` kept under ``root``."""
    return read_table(spark, table_path(spark, root, name), schema)


def read_admission_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw admission messages under ``root``, with the declared schema."""
    return read_named_table(spark, root, "admission_messages", schemas.MESSAGE_SCHEMA)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three gold tables under ``root``, each with its declared schema."""
    return {
        "patients": read_named_table(
            spark, root, "patient_versions", schemas.PATIENT_DIM_SCHEMA
        ),
        "departments": read_named_table(
            spark, root, "department_units", schemas.DEPARTMENT_DIM_SCHEMA
        ),
        "facts": read_named_table(spark, root, "stay_facts", schemas.FACT_SCHEMA),
    }


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
) -> None:
    """Expose a table folder as a typed SQL table under ``name``.

    The catalog entry points at the committed version, so SQL clients read
    exactly the last committed write.  Registering again re-points it.
    ``name`` may have a database before a dot.  Only external entries are
    dropped, which never touches data; a managed table of that name is an error.
    """
    location = committed_path(spark, path)
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; choose another name")
        spark.sql(f"DROP TABLE {quoted}")
    escaped = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {quoted} ({_ddl(schema)}) USING {fmt} LOCATION '{escaped}'"
    )


def scan_registered_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a registered table, through the catalog."""
    return spark.table(name)
