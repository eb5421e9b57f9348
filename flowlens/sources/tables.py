"""Readers for the upload tables.

The store keeps raw uploads as Parquet tables:

* ``uploads``: one row per uploaded file (log id, file name, header, removal time),
* ``log_rows``: one row per data line, every value kept as text,
* ``prefix_cuts``, ``interventions``, ``path_choices``: analyst requests.

Readers give each table a fixed schema, so a scan reads only the columns a
query uses and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOADS_SCHEMA = (
    "log_id string, file_name string, uploaded_at timestamp_ntz, uploaded_by string, "
    "header array<string>, removed_at timestamp_ntz"
)
LOG_ROWS_SCHEMA = (
    "log_id string, line_no bigint, case_ref string, event string, activity string, "
    "task string, system_name string, user_name string, team string, "
    "start_time string, end_time string, cost string, note string"
)
PREFIX_CUTS_SCHEMA = "log_id string, case_ref string, k int, requested_at timestamp_ntz"
INTERVENTIONS_SCHEMA = (
    "scenario string, activity string, kind string, amount string, set_at timestamp_ntz"
)
PATH_CHOICES_SCHEMA = "list_name string, source string, target string"

# Header names as they appear in uploaded CSV files, mapped to log_rows columns.
HEADER_TO_COLUMN = {
    "CASE ID": "case_ref",
    "CASE_ID": "case_ref",
    "EVENT": "event",
    "ACTIVITY": "activity",
    "TASK": "task",
    "SYSTEM NAME": "system_name",
    "USER": "user_name",
    "TEAM": "team",
    "START TIME": "start_time",
    "END TIME": "end_time",
    "COST": "cost",
    "NOTE": "note",
}


def _read(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    cols = [f.split()[0] for f in schema.split(", ")]
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    # Cast to the declared schema (Parquet timestamps may carry a zone flag).
    types = dict(f.split(" ", 1) for f in schema.split(", "))
    return df.select([F.col(c).cast(types[c]).alias(c) for c in cols])


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "uploads", UPLOADS_SCHEMA)


def read_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_narrow_scan(_read(spark, tables_dir, "log_rows", LOG_ROWS_SCHEMA), ["log_id", "line_no"])




def spread_narrow_scan(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a scan that yields fewer splits than there are cores.

    A file with a single large row group is read by one task, which would
    then parse every line alone.  Such a scan is hash-partitioned on ``keys``
    (deterministic under retries) across the cluster's cores.  A wide scan,
    as on a large table, is returned unchanged and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def log_rows_count(spark: SparkSession, tables_dir: str) -> int:
    """Number of stored upload lines now, from the files' metadata."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/log_rows.parquet").count()


def read_prefix_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "prefix_cuts", PREFIX_CUTS_SCHEMA)


def read_interventions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "interventions", INTERVENTIONS_SCHEMA)


def read_path_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "path_choices", PATH_CHOICES_SCHEMA)


def live_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose removal has not been requested."""
    return uploads.where(F.col("removed_at").isNull())


def header_flags(uploads: DataFrame) -> DataFrame:
    """Per log: which optional columns its file header carries.

    The header, not the values, decides how a log is read: a column absent
    from the header is treated differently from a present column with nulls.
    """
    h = F.col("header")
    return uploads.select(
        "log_id",
        (F.array_contains(h, "CASE ID") | F.array_contains(h, "CASE_ID")).alias("has_case"),
        F.array_contains(h, "EVENT").alias("has_event"),
        F.array_contains(h, "ACTIVITY").alias("has_activity"),
        F.array_contains(h, "TASK").alias("has_task"),
        F.array_contains(h, "SYSTEM NAME").alias("has_system"),
        F.array_contains(h, "USER").alias("has_user"),
        F.array_contains(h, "TEAM").alias("has_team"),
        F.array_contains(h, "START TIME").alias("has_start"),
        F.array_contains(h, "END TIME").alias("has_end"),
    )
