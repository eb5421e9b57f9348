"""What-if jobs: scenario rules applied to recorded durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import whatif as W
from flowlens.plans.common import PREPARED_EVENTS_SQL, events
from flowlens.sources.tables import read_interventions


def _applied(spark, tables_dir):
    return W.apply_interventions(events(spark, tables_dir), read_interventions(spark, tables_dir))


def duration_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.duration_distributions(events(spark, tables_dir))


def apply_interventions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.intervention_rows(_applied(spark, tables_dir))


def _totals(spark, tables_dir):
    return W.scenario_case_totals_preaggregated(events(spark, tables_dir), read_interventions(spark, tables_dir))


def scenario_case_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir).drop("b_us", "s_us")


def scenario_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.scenario_comparison(_totals(spark, tables_dir))


def scenario_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.scenario_histogram(_totals(spark, tables_dir))


# Expected-result SQL (DuckDB) for the jobs above, as tests of them.
DURATION_DISTRIBUTIONS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, activity, duration_us, count(*) AS n FROM events
WHERE activity IS NOT NULL AND duration_us IS NOT NULL GROUP BY ALL"""

_APPLIED = PREPARED_EVENTS_SQL + r""",
rules AS (
  SELECT scenario, activity, kind, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario, activity
                                 ORDER BY set_at DESC, kind NULLS LAST, amount NULLS LAST) AS r
    FROM interventions) WHERE r = 1),
scenarios AS (SELECT DISTINCT scenario FROM interventions),
applied AS (
  SELECT s.scenario, e.log_id, e.case_id, e.event_seq, e.activity,
         CAST(e.duration_us AS DECIMAL(38, 6)) AS base_us,
         CAST(CASE
           WHEN e.duration_us IS NULL THEN NULL
           WHEN r.kind = 'SPEEDUP' AND TRY_CAST(r.amount AS DECIMAL(20, 10)) IS NOT NULL
             THEN CAST(e.duration_us * (1 - TRY_CAST(r.amount AS DECIMAL(20, 10))) AS DECIMAL(38, 6))
           WHEN r.kind = 'SLOWDOWN' AND TRY_CAST(r.amount AS DECIMAL(20, 10)) IS NOT NULL
             THEN CAST(e.duration_us * (1 + TRY_CAST(r.amount AS DECIMAL(20, 10))) AS DECIMAL(38, 6))
           WHEN r.kind = 'DETERMINISTIC' AND regexp_full_match(trim(r.amount), '(\d+):(\d{1,2}):(\d{1,2})')
             THEN CAST((CAST(regexp_extract(trim(r.amount), '^(\d+):', 1) AS DECIMAL(20, 0)) * 3600
                   + CAST(regexp_extract(trim(r.amount), ':(\d{1,2}):', 1) AS DECIMAL(20, 0)) * 60
                   + CAST(regexp_extract(trim(r.amount), ':(\d{1,2})$', 1) AS DECIMAL(20, 0))) * 1000000
                  AS DECIMAL(38, 6))
           ELSE CAST(e.duration_us AS DECIMAL(38, 6)) END AS DECIMAL(38, 6)) AS new_us
  FROM events e CROSS JOIN scenarios s
  LEFT JOIN rules r ON r.scenario = s.scenario AND r.activity = e.activity),
totals AS (
  SELECT scenario, log_id, case_id, coalesce(sum(base_us), 0) AS b_us, coalesce(sum(new_us), 0) AS s_us
  FROM applied GROUP BY ALL)"""

APPLY_INTERVENTIONS_SQL = _APPLIED + """
SELECT scenario, log_id, event_seq, activity, CAST(base_us AS DOUBLE) / 60000000.0::DOUBLE AS base_min,
       CAST(new_us AS DOUBLE) / 60000000.0::DOUBLE AS new_min FROM applied"""

SCENARIO_CASE_TOTALS_SQL = _APPLIED + """
SELECT scenario, log_id, case_id, CAST(b_us AS DOUBLE) / 60000000.0::DOUBLE AS baseline_work_min,
       CAST(s_us AS DOUBLE) / 60000000.0::DOUBLE AS scenario_work_min FROM totals"""

SCENARIO_COMPARISON_SQL = _APPLIED + """
SELECT scenario, log_id, b AS baseline_mean_min, s AS scenario_mean_min,
       CASE WHEN b <> 0 THEN (b - s) / b * 100.0::DOUBLE END AS improvement_pct,
       CASE WHEN b = 0 THEN NULL WHEN (b - s) / b * 100.0::DOUBLE >= 0 THEN 'faster' ELSE 'slower' END
         AS verdict
FROM (
  SELECT scenario, log_id,
         (CAST(sum(b_us) AS DOUBLE) / CAST(count(*) AS DOUBLE)) / 60000000.0::DOUBLE AS b,
         (CAST(sum(s_us) AS DOUBLE) / CAST(count(*) AS DOUBLE)) / 60000000.0::DOUBLE AS s
  FROM totals GROUP BY ALL)"""

SCENARIO_HISTOGRAM_SQL = _APPLIED + """,
long AS (
  SELECT scenario, log_id, 'baseline' AS series, CAST(b_us AS DOUBLE) / 60000000.0::DOUBLE AS x FROM totals
  UNION ALL
  SELECT scenario, log_id, 'scenario', CAST(s_us AS DOUBLE) / 60000000.0::DOUBLE FROM totals),
rng AS (SELECT scenario, log_id, min(x) AS lo, max(x) AS hi FROM long GROUP BY ALL),
binned AS (
  SELECT l.scenario, l.log_id, series, lo, hi,
         CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor((x - lo) / ((hi - lo) / 40.0::DOUBLE)) AS BIGINT) + 1, 40) END AS bin
  FROM long l JOIN rng USING (scenario, log_id))
SELECT scenario, log_id, series, CAST(bin AS INTEGER) AS bin,
       lo + (bin - 1) * ((hi - lo) / 40.0::DOUBLE) AS bin_lo, lo + bin * ((hi - lo) / 40.0::DOUBLE) AS bin_hi,
       count(*) AS n
FROM binned GROUP BY scenario, log_id, series, bin, lo, hi"""
