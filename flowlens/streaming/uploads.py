"""Watch an upload folder and store every new CSV file as a log.

Structured Streaming's file source lists new files and records them in the
query's checkpoint; each micro-batch is assembled into upload lines (see
``flowlens.sources.csv_upload``) and handed to the event store.  The store
skips logs it already holds, so a micro-batch replayed after a failure does
not store anything twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.sources.csv_upload import (
    DEFAULT_LOG_ID_PATTERN, assemble_lines, csv_rows, file_headers, lines_as_log_rows, uploads_from_files,
)
from flowlens.sources.store import LogStore


def stream_uploads(spark: SparkSession, upload_dir: str, store_root: str, checkpoint_location: str,
                   log_id_pattern: str = DEFAULT_LOG_ID_PATTERN, available_now: bool = False,
                   max_files_per_trigger: int = 100, rename: Mapping[str, str] | None = None) -> StreamingQuery:
    """Start ingesting CSV uploads from ``upload_dir`` into the store at ``store_root``.

    With ``available_now=True`` the query processes the files present and stops.
    ``rename`` maps column names of the files to the known ones.
    """
    # Only the names are streamed; each micro-batch reads its files at the width of their own headers.
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.format("binaryFile").schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    raw = files.load(upload_dir).select(F.col("_metadata.file_path").alias("path"))
    store = LogStore(spark, store_root)

    def store_batch(batch: DataFrame, _epoch: int) -> None:
        paths = [unquote(row.path) for row in batch.collect()]  # at most max_files_per_trigger
        if not paths:
            return
        # Row ids are derived from file positions, so a recomputed block gets the same ids.
        rows = csv_rows(batch.sparkSession, paths).persist()
        headers = file_headers(rows, rename)
        lines = assemble_lines(rows, headers, log_id_pattern)
        store.ingest(uploads_from_files(headers, log_id_pattern), lines_as_log_rows(lines))
        rows.unpersist()

    writer = raw.writeStream.foreachBatch(store_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
