"""Current state of every case while log lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.prepare import prepare_log
from flowlens.operators.sequence import CASE_KEYS
from flowlens.sources.tables import LOG_ROWS_SCHEMA


def status_of_cases(events: DataFrame) -> DataFrame:
    """Per case: number of events, first and last start, and the label of the event that started last.

    Events without a start count, but are never the last; of several that start last, the
    one with the largest ``event_seq`` is taken.  Works on tables and on streams.
    """
    started = F.when(F.col("start_ts").isNotNull(), F.struct("start_ts", "event_seq", "event"))
    status = events.groupBy(*CASE_KEYS).agg(
        F.count(F.lit(1)).alias("n_events"), F.min("start_ts").alias("first_start"), F.max(started).alias("last"))
    return status.select(
        *CASE_KEYS, "n_events", "first_start",
        F.col("last.start_ts").alias("last_start"), F.col("last.event").alias("last_event"))


def stream_case_status(spark: SparkSession, uploads: DataFrame, lines_path: str, status_dir: str,
                       available_now: bool = False, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Keep the status of all cases in ``status_dir`` as Parquet files of lines arrive at ``lines_path``.

    Each micro-batch appends the cases that it changed, marked with the batch's number;
    ``current_status`` reads the newest state of each.  The query's checkpoint lies
    beside them: started again with the same folder, it goes on after the last
    finished batch.  A batch repeated after a failure appends equal rows, which
    do no harm.  Counts live in Spark's state store, one small row for each case;
    for many cases, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB one.
    """
    lines = spark.readStream.schema(LOG_ROWS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    status = status_of_cases(prepare_log(uploads, lines.parquet(lines_path)))

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(f"{status_dir}/changes")

    writer = status.writeStream.outputMode("update").foreachBatch(append)
    writer = writer.option("checkpointLocation", f"{status_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """The newest state of every case that ``stream_case_status`` has written."""
    changes = spark.read.parquet(f"{status_dir}/changes")
    values = ["n_events", "first_start", "last_start", "last_event"]
    newest = changes.groupBy(*CASE_KEYS).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*CASE_KEYS, *[F.col(f"newest.{c}").alias(c) for c in values])
