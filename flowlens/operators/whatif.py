"""What-if analysis: apply duration rules to the recorded events and re-aggregate.

Instead of simulating random walks, each scenario's rules are applied to every
recorded event and case work times are summed again, giving the expected
effect over the cases actually seen.  Durations are kept as decimal
microseconds so that sums are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.intervals import HMS_PATTERN
from flowlens.functions.timestamps import US_PER_MIN
from flowlens.operators.distributions import histogram
from flowlens.operators.sequence import CASE_KEYS

US = "decimal(38,6)"


def duration_distributions(events: DataFrame) -> DataFrame:
    """Counts of each distinct duration per activity (non-null activity and duration)."""
    return events.where(F.col("activity").isNotNull() & F.col("duration_us").isNotNull()) \
        .groupBy("log_id", "activity", "duration_us").agg(F.count(F.lit(1)).alias("n"))


def current_rules(interventions: DataFrame) -> DataFrame:
    """The latest rule per (scenario, activity); repeated rows collapse."""
    w = Window.partitionBy("scenario", "activity").orderBy(
        F.col("set_at").desc(), F.col("kind").asc_nulls_last(), F.col("amount").asc_nulls_last())
    return interventions.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r", "set_at")


def _hms_us(amount: str = "amount"):
    text = F.trim(F.col(amount))
    h = F.regexp_extract(text, HMS_PATTERN, 1).try_cast("decimal(20,0)")
    m = F.regexp_extract(text, HMS_PATTERN, 2).try_cast("decimal(20,0)")
    s = F.regexp_extract(text, HMS_PATTERN, 3).try_cast("decimal(20,0)")
    return F.when(text.rlike(HMS_PATTERN), (h * 3600 + m * 60 + s) * 1_000_000)


def apply_interventions(events: DataFrame, interventions: DataFrame) -> DataFrame:
    """One row per (scenario, event) with the base and the scenario duration.

    ``SPEEDUP v`` scales by ``1 - v``, ``SLOWDOWN v`` by ``1 + v`` (``v`` used as
    given), ``DETERMINISTIC h:mm:ss`` sets a fixed duration.  Another kind, an
    unreadable amount or no rule leaves the duration unchanged; a null
    duration stays null.  Kinds are compared exactly.

    Rules form a small fixed-size table: the scenario names are expanded onto
    each event and the rules joined by broadcast.
    """
    rules = current_rules(interventions)
    scenarios = [r[0] for r in rules.select("scenario").distinct().orderBy("scenario").collect()]
    if not scenarios:
        empty = events.limit(0).select(F.lit(None).cast("string").alias("scenario"), "*")
        events = empty
    else:
        events = events.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))
    joined = events.join(F.broadcast(rules), ["scenario", "activity"], "left")
    base = F.col("duration_us").cast(US)
    v = F.col("amount").try_cast("decimal(20,10)")
    new_us = (
        F.when(F.col("duration_us").isNull(), F.lit(None).cast(US))
        .when((F.col("kind") == "SPEEDUP") & v.isNotNull(), (base * (F.lit(1) - v)).cast(US))
        .when((F.col("kind") == "SLOWDOWN") & v.isNotNull(), (base * (F.lit(1) + v)).cast(US))
        .when((F.col("kind") == "DETERMINISTIC") & _hms_us().isNotNull(), _hms_us().cast(US))
        .otherwise(base)
    )
    return joined.select("scenario", "log_id", "case_id", "event_seq", "activity",
                         base.alias("base_us"), new_us.alias("new_us"))


def intervention_rows(applied: DataFrame) -> DataFrame:
    return applied.select(
        "scenario", "log_id", "event_seq", "activity",
        (F.col("base_us").cast("double") / F.lit(US_PER_MIN)).alias("base_min"),
        (F.col("new_us").cast("double") / F.lit(US_PER_MIN)).alias("new_min"))


def scenario_case_totals(applied: DataFrame) -> DataFrame:
    """Baseline and scenario work minutes per (scenario, case); 0 when no duration."""
    agg = applied.groupBy("scenario", *CASE_KEYS).agg(
        F.coalesce(F.sum("base_us"), F.lit(0).cast(US)).alias("b"),
        F.coalesce(F.sum("new_us"), F.lit(0).cast(US)).alias("s"))
    return agg.select("scenario", *CASE_KEYS,
                      (F.col("b").cast("double") / F.lit(US_PER_MIN)).alias("baseline_work_min"),
                      (F.col("s").cast("double") / F.lit(US_PER_MIN)).alias("scenario_work_min"),
                      F.col("b").alias("b_us"), F.col("s").alias("s_us"))


def scenario_comparison(totals: DataFrame) -> DataFrame:
    """Mean case work with and without each scenario, improvement in percent and verdict."""
    agg = totals.groupBy("scenario", "log_id").agg(
        F.sum("b_us").alias("b"), F.sum("s_us").alias("s"), F.count(F.lit(1)).alias("n"))
    b = (F.col("b").cast("double") / F.col("n")) / F.lit(US_PER_MIN)
    s = (F.col("s").cast("double") / F.col("n")) / F.lit(US_PER_MIN)
    out = agg.select("scenario", "log_id", b.alias("baseline_mean_min"), s.alias("scenario_mean_min"))
    pct = F.when(F.col("baseline_mean_min") != 0, (F.col("baseline_mean_min") - F.col("scenario_mean_min"))
                 / F.col("baseline_mean_min") * 100.0)
    out = out.withColumn("improvement_pct", pct)
    verdict = F.when(F.col("improvement_pct") >= 0, "faster").when(F.col("improvement_pct") < 0, "slower")
    return out.withColumn("verdict", verdict)


def scenario_histogram(totals: DataFrame, n_bins: int = 40) -> DataFrame:
    """Baseline and scenario case totals binned on shared bins per (scenario, log)."""
    long = totals.select(
        "scenario", "log_id",
        F.explode(F.array(
            F.struct(F.lit("baseline").alias("series"), F.col("baseline_work_min").alias("x")),
            F.struct(F.lit("scenario").alias("series"), F.col("scenario_work_min").alias("x")),
        )).alias("p")).select("scenario", "log_id", "p.series", "p.x")
    return histogram(long, ["scenario", "log_id", "series"], "x", n_bins,
                     range_keys=["scenario", "log_id"])


def scenario_case_totals_preaggregated(events: DataFrame, interventions: DataFrame) -> DataFrame:
    """Same totals as ``scenario_case_totals(apply_interventions(...))``, aggregated first.

    A rule changes every duration of its activity the same way (a factor, or
    a fixed value per event), so a case's scenario total only needs, per
    activity, the sum and the count of its durations.  Events are reduced to
    one row per (case, activity) with map-side partial aggregation.  The few
    scenarios are summed side by side, one column each, and become rows only once each case is one row.
    """
    per = events.groupBy(*CASE_KEYS, "activity").agg(
        F.sum(F.col("duration_us").cast(US)).alias("base_us"), F.count("duration_us").alias("n_dur"))
    rules = current_rules(interventions)
    scenarios = [r[0] for r in rules.select("scenario").distinct().orderBy("scenario").collect()]
    if not scenarios:
        return per.limit(0).select(F.lit(None).cast("string").alias("scenario"), *CASE_KEYS,
                                   F.lit(0.0).alias("baseline_work_min"), F.lit(0.0).alias("scenario_work_min"),
                                   F.lit(0).cast(US).alias("b_us"), F.lit(0).cast(US).alias("s_us"))
    of = {s: F.max(F.when(F.col("scenario") == F.lit(s), F.struct("kind", "amount"))) for s in scenarios}
    by_activity = rules.groupBy("activity").agg(*[rule.alias(f"rule_{i}") for i, rule in enumerate(of.values())])
    joined = per.join(F.broadcast(by_activity), "activity", "left")
    base = F.col("base_us")

    def new_us(i: int):
        kind, amount = F.col(f"rule_{i}.kind"), f"rule_{i}.amount"
        v = F.col(amount).try_cast("decimal(20,10)")
        return (
            F.when(F.col("n_dur") == 0, F.lit(None).cast(US))
            .when((kind == "SPEEDUP") & v.isNotNull(), (base * (F.lit(1) - v)).cast(US))
            .when((kind == "SLOWDOWN") & v.isNotNull(), (base * (F.lit(1) + v)).cast(US))
            .when((kind == "DETERMINISTIC") & _hms_us(amount).isNotNull(),
                  (_hms_us(amount) * F.col("n_dur")).cast(US))
            .otherwise(base.cast(US))
        )

    def total(us):
        return F.coalesce(F.sum(us), F.lit(0).cast(US))

    cases = joined.groupBy(*CASE_KEYS).agg(
        total(base).alias("b"), *[total(new_us(i)).alias(f"s_{i}") for i in range(len(scenarios))])
    each = [F.struct(F.lit(s).cast("string").alias("scenario"), F.col(f"s_{i}").alias("s")) for i, s in enumerate(scenarios)]
    agg = cases.select(*CASE_KEYS, "b", F.explode(F.array(*each)).alias("x")).select("x.scenario", *CASE_KEYS, "b", "x.s")
    return agg.select("scenario", *CASE_KEYS,
                      (F.col("b").cast("double") / F.lit(US_PER_MIN)).alias("baseline_work_min"),
                      (F.col("s").cast("double") / F.lit(US_PER_MIN)).alias("scenario_work_min"),
                      F.col("b").alias("b_us"), F.col("s").alias("s_us"))
