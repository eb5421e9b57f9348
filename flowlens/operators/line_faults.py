"""Faults of uploaded lines: missing or unreadable values, negative durations, repeated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import strip_blank_or_null
from flowlens.functions.timestamps import micros_between
from flowlens.operators.prepare import live_lines, parsed_times, resolved_labels
from flowlens.sources.tables import live_uploads

FAULTS = ["no_case", "no_event", "bad_start", "bad_end", "negative", "repeated"]


def line_faults(uploads: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Every line of a live log, unchanged, with ``faults``: the names of what is wrong with it.

    A line is ``repeated`` if an earlier line of its log equals it in every column
    but the line number; nulls equal each other, and the first copy is no fault.  Copies
    are found by a checksum of the columns, counted before the shuffle, so that a line
    repeated very often stays cheap.  An end time is only missed where the file has
    such a column.
    """
    columns = log_rows.columns
    live = live_uploads(uploads).dropDuplicates(["log_id"])
    content = F.to_json(F.struct(*[c for c in columns if c != "line_no"]))
    lines = live_lines(live, log_rows.withColumn("content_sum", F.sha2(content, 256)), live_only=False)
    copies = log_rows.select("log_id", "line_no", F.sha2(content, 256).alias("content_sum")).groupBy(
        "log_id", "content_sum").agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n_copies"))
    lines = lines.join(copies.where("n_copies > 1").drop("n_copies"), ["log_id", "content_sum"], "left")
    event, _ = resolved_labels(lines)
    start, end = parsed_times(lines)
    wrong: dict[str, Column] = {
        "no_case": strip_blank_or_null(F.col("case_ref")).isNull(),
        "no_event": event.isNull(),
        "bad_start": start.isNull(),
        "bad_end": F.col("has_end") & end.isNull(),
        "negative": micros_between(start, end) < 0,
        "repeated": F.col("line_no") > F.col("first_line"),
    }
    faults = F.array_compact(F.array(*[F.when(wrong[name], F.lit(name)) for name in FAULTS]))
    return lines.select(*columns, faults.alias("faults"))


def fault_counts(uploads: DataFrame, log_rows: DataFrame, faulty: DataFrame) -> DataFrame:
    """Per live log: its lines, its lines with each fault, and its lines with any fault."""
    lines = log_rows.groupBy("log_id").agg(F.count(F.lit(1)).alias("n_lines"))
    counts = faulty.groupBy("log_id").agg(
        *[F.count_if(F.array_contains("faults", name)).alias(f"n_{name}") for name in FAULTS],
        F.count(F.lit(1)).alias("n_faulty"))
    live = live_uploads(uploads).select("log_id").distinct()
    return live.join(lines, "log_id", "left").join(counts, "log_id", "left").na.fill(0)
