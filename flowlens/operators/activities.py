"""Per-label and per-log aggregates (frequencies, durations, KPIs).

Labels are grouped by exact text and null labels form no group.  Duration
statistics skip null durations and keep negative ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.timestamps import US_PER_HOUR, US_PER_MIN, US_PER_SEC, micros_between
from flowlens.operators.quantiles import value_summary
from flowlens.operators.sequence import CASE_KEYS
from flowlens.operators.stats import exact_sum, scaled, scaled_mean


def _by_label(events: DataFrame, label: str = "event"):
    return events.where(F.col(label).isNotNull()).groupBy("log_id", label)


def _mean_min():
    return scaled_mean(exact_sum("duration_us"), F.count("duration_us"), US_PER_MIN)


def activity_frequency(events: DataFrame) -> DataFrame:
    return _by_label(events).agg(F.count(F.lit(1)).alias("n"))


def activity_mean_duration(events: DataFrame) -> DataFrame:
    return _by_label(events).agg(_mean_min().alias("mean_min"))


def activity_duration_range(events: DataFrame) -> DataFrame:
    return _by_label(events).agg(
        F.count(F.lit(1)).alias("frequency"),
        _mean_min().alias("mean_min"),
        (F.min("duration_us") / F.lit(US_PER_MIN)).alias("min_min"),
        (F.max("duration_us") / F.lit(US_PER_MIN)).alias("max_min"),
    )


def activity_performance(events: DataFrame) -> DataFrame:
    """Frequency, mean and total minutes per label (total 0 when no duration)."""
    return _by_label(events).agg(
        F.count(F.lit(1)).alias("frequency"),
        _mean_min().alias("mean_min"),
        F.coalesce(scaled(exact_sum("duration_us"), US_PER_MIN), F.lit(0.0)).alias("total_min"),
    )


def activity_duration_stats(events: DataFrame) -> DataFrame:
    """Per label, in seconds: count, mean, median, min, max and total of non-null durations."""
    labelled = events.where(F.col("event").isNotNull())
    return value_summary(labelled, ["log_id", "event"], "duration_us", [0.5], US_PER_SEC).select(
        "log_id", "event", F.col("n_values").alias("n"),
        scaled_mean(F.col("total"), F.col("n_values"), US_PER_SEC).alias("mean_sec"),
        F.col("q")[0].alias("median_sec"),
        (F.col("least") / F.lit(US_PER_SEC)).alias("min_sec"),
        (F.col("most") / F.lit(US_PER_SEC)).alias("max_sec"),
        F.coalesce(scaled(F.col("total"), US_PER_SEC), F.lit(0.0)).alias("total_sec"),
    )


def activity_contribution(events: DataFrame) -> DataFrame:
    """Per activity, in hours: total, mean, median, p90, and distinct cases involved.

    Groups by the coarse ``activity`` column; activities with no duration at
    all are left out.  ``n_cases`` counts cases over all the activity's events.
    """
    labelled = events.where(F.col("activity").isNotNull())
    keys = ["log_id", "activity"]
    times = value_summary(labelled, keys, "duration_us", [0.5, 0.9], US_PER_HOUR).where("n_values > 0")
    cases = labelled.groupBy(*keys).agg(F.count_distinct("case_id").alias("n_cases"))
    return times.join(cases, keys).select(
        *keys, scaled(F.col("total"), US_PER_HOUR).alias("total_hours"),
        scaled_mean(F.col("total"), F.col("n_values"), US_PER_HOUR).alias("mean_hours"),
        F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"), "n_cases")


def activity_bottlenecks(events: DataFrame) -> DataFrame:
    """Labels scored by frequency x mean minutes, each label with its own mean."""
    agg = _by_label(events).agg(F.count(F.lit(1)).alias("frequency"), _mean_min().alias("mean_min"))
    return agg.withColumn("score", F.col("frequency") * F.col("mean_min"))


def system_frequency(events: DataFrame) -> DataFrame:
    return _by_label(events, "system_name").agg(F.count(F.lit(1)).alias("n"))


def system_mean_duration(events: DataFrame) -> DataFrame:
    return _by_label(events, "system_name").agg(_mean_min().alias("mean_min"))


def approx_activity_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label: exact count and approximate p50, p90, p99 of duration minutes.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side, so
    its memory does not grow with the group.
    """
    mins = F.col("duration_us") / F.lit(US_PER_MIN)
    q = F.percentile_approx(mins, [0.5, 0.9, 0.99], accuracy)
    agg = events.where(F.col("event").isNotNull() & F.col("duration_us").isNotNull()) \
        .groupBy("log_id", "event").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("log_id", "event", "n", F.col("q")[0].alias("p50_min"),
                      F.col("q")[1].alias("p90_min"), F.col("q")[2].alias("p99_min"))


def filter_domains(events: DataFrame) -> DataFrame:
    """Per log: sorted distinct event types and teams, earliest and latest start."""
    return events.groupBy("log_id").agg(
        F.sort_array(F.collect_set("event")).alias("event_types"),
        F.sort_array(F.collect_set("team")).alias("teams"),
        F.min("start_ts").alias("min_start"),
        F.max("start_ts").alias("max_start"),
    )


def log_kpis(events: DataFrame) -> DataFrame:
    """Per log: cases, events and mean case work minutes (cases without durations count 0)."""
    per_case = events.groupBy(*CASE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(exact_sum("duration_us"), F.lit(0).cast("decimal(30,0)")).alias("work_us"))
    return per_case.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.sum("n").alias("n_events"),
        scaled_mean(F.sum("work_us"), F.count(F.lit(1)), US_PER_MIN).alias("mean_work_min"),
    )


def log_summary(events_flagged: DataFrame) -> DataFrame:
    """Per log: distinct cases, users and systems, events, mean and median case span.

    Users and systems are null when the log's header lacks the column.  Span
    statistics are rounded to 2 decimals.
    """
    per_case = events_flagged.groupBy(*CASE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        micros_between(F.min("start_ts"), F.max("end_ts")).alias("span_us"),
        F.first("has_user").alias("has_user"),
        F.first("has_system").alias("has_system"),
    )
    spans = value_summary(per_case, ["log_id"], "span_us", [0.5], US_PER_MIN).select(
        "log_id",
        F.round(scaled_mean(F.col("total"), F.col("n_values"), US_PER_MIN), 2).alias("mean_span_min"),
        F.round(F.col("q")[0], 2).alias("median_span_min"))
    per_log = per_case.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.sum("n").alias("n_events"),
        F.first("has_user").alias("has_user"),
        F.first("has_system").alias("has_system"),
    ).join(spans, "log_id")
    users = events_flagged.where(F.col("user_name").isNotNull()).select("log_id", "user_name").distinct() \
        .groupBy("log_id").agg(F.count(F.lit(1)).alias("u"))
    systems = events_flagged.where(F.col("system_name").isNotNull()).select("log_id", "system_name") \
        .distinct().groupBy("log_id").agg(F.count(F.lit(1)).alias("s"))
    out = per_log.join(users, "log_id", "left").join(systems, "log_id", "left")
    return out.select(
        "log_id", "n_cases",
        F.when(F.col("has_user"), F.coalesce("u", F.lit(0))).cast("bigint").alias("n_users"),
        F.when(F.col("has_system"), F.coalesce("s", F.lit(0))).cast("bigint").alias("n_systems"),
        "n_events", "mean_span_min", "median_span_min")

