"""How many events a team handles at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.timestamps import US_PER_MIN, micros_between
from flowlens.operators.stats import exact_sum, scaled

TEAM_KEYS = ["log_id", "team"]


def team_workload(events: DataFrame) -> DataFrame:
    """Per team: events, worked and busy minutes, and the most events running at once with their first instant.

    An event runs from its start up to, but not including, its end; events without a team or
    a positive duration are left out.  Starts and ends are first summed per instant, then
    counted up day by day: each day starts from the sum of the days before, so that a
    large team's events are shared by many tasks.
    """
    running = events.where(F.col("team").isNotNull() & (F.col("duration_us") > 0))
    work = running.groupBy(*TEAM_KEYS).agg(
        F.count(F.lit(1)).alias("n_events"), scaled(exact_sum("duration_us"), US_PER_MIN).alias("work_min"))
    changes = F.inline(F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change"))))
    instants = running.select(*TEAM_KEYS, changes).groupBy(*TEAM_KEYS, "at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("day", F.to_date("at"))
    by_day = Window.partitionBy(*TEAM_KEYS).orderBy("day")
    days = instants.groupBy(*TEAM_KEYS, "day").agg(F.sum("change").alias("total"))
    days = days.select(*TEAM_KEYS, "day", (F.sum("total").over(by_day) - F.col("total")).alias("before"))
    within_day = Window.partitionBy(*TEAM_KEYS, "day").orderBy("at")
    counted = instants.join(days, [*TEAM_KEYS, "day"]).withColumn(
        "parallel", F.col("before") + F.sum("change").over(within_day))
    # Busy time is the sum of the instants at which work stops, less those at which it begins.
    micros = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at"))
    stops = (F.col("parallel") == 0) & (F.col("change") < 0)
    begins = (F.col("parallel") > 0) & (F.col("parallel") == F.col("change"))
    busy = counted.groupBy(*TEAM_KEYS).agg(
        scaled(exact_sum(F.when(stops, micros).when(begins, -micros)), US_PER_MIN).alias("busy_min"),
        F.min(F.struct((-F.col("parallel")).alias("less"), F.col("at"))).alias("peak"))
    return work.join(busy, TEAM_KEYS).select(
        *TEAM_KEYS, "n_events", "work_min", "busy_min", (-F.col("peak.less")).alias("max_parallel"),
        F.col("peak.at").alias("peak_start"))
