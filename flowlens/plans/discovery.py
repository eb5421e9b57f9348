"""Process-discovery jobs: transitions, graphs, bottlenecks, variants, Markov chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import discovery as D
from flowlens.operators import markov as M
from flowlens.operators.activities import activity_bottlenecks
from flowlens.operators.sequence import case_sequence, case_variants as variants_of
from flowlens.operators.truncate import truncate_cases as truncate_op
from flowlens.operators.events import filter_case, filter_event_types, filter_start_range, filter_teams
from flowlens.plans.common import (
    PREPARED_EVENTS_SQL, SEQUENCE_SQL, events, flagged_events, mean_sql, sequence_options,
)
from flowlens.sources.tables import read_path_choices, read_prefix_cuts

# Process-map defaults: top variants kept and minimum edge frequency.
TOP_VARIANTS = 3
MIN_EDGE_FREQUENCY = 10
# Allow-list used by the edge filter report.
ALLOW_LIST_NAME = "odd_labels"
# Number of likeliest next activities reported by the Markov chain.
MARKOV_TOP_K = 3


def _trans(spark, tables_dir):
    return D.transitions(events(spark, tables_dir), options=sequence_options(spark, tables_dir))


def transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.transition_rows(_trans(spark, tables_dir))


def dfg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dfg(_trans(spark, tables_dir))


def path_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.path_performance(_trans(spark, tables_dir))


def path_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.path_bottlenecks(_trans(spark, tables_dir))


def bottleneck_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and path bottlenecks of every log in one table (``kind`` tells them apart)."""
    ev = events(spark, tables_dir)
    acts = activity_bottlenecks(ev).select(
        F.lit("activity").alias("kind"), "log_id", F.col("event").alias("source"),
        F.lit(None).cast("string").alias("target"), "frequency",
        F.col("mean_min"), "score")
    paths = D.path_bottlenecks(D.transitions(ev, options=sequence_options(spark, tables_dir))).select(
        F.lit("path").alias("kind"), "log_id", "source", "target", "frequency",
        F.col("mean_transition_min").alias("mean_min"), "score")
    return acts.unionByName(paths)


def waiting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.waiting_times(_trans(spark, tables_dir))


def performance_dfg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.performance_dfg(_trans(spark, tables_dir))


def weighted_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.weighted_bottlenecks(D.performance_dfg(_trans(spark, tables_dir)))


def approx_edge_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.approx_edge_wait_quantiles(_trans(spark, tables_dir))


def edges_min_frequency(spark: SparkSession, tables_dir: str, min_freq: int = MIN_EDGE_FREQUENCY) -> DataFrame:
    return D.edges_min_frequency(D.dfg(_trans(spark, tables_dir)), min_freq)


def edges_allow_list(spark: SparkSession, tables_dir: str, list_name: str = ALLOW_LIST_NAME) -> DataFrame:
    pairs = read_path_choices(spark, tables_dir).where(F.col("list_name") == list_name)
    return D.edges_allow_list(D.dfg(_trans(spark, tables_dir)), pairs)


def dfg_nodes(spark: SparkSession, tables_dir: str, min_freq: int = MIN_EDGE_FREQUENCY) -> DataFrame:
    return D.dfg_nodes(D.edges_min_frequency(D.dfg(_trans(spark, tables_dir)), min_freq))


def process_map(spark: SparkSession, tables_dir: str, top_k: int = TOP_VARIANTS,
                min_freq: int = MIN_EDGE_FREQUENCY) -> DataFrame:
    """Edges of the process map (the nodes are available from ``process_map_nodes``)."""
    edges, _ = D.process_map(events(spark, tables_dir), "event", top_k, min_freq,
                             options=sequence_options(spark, tables_dir))
    return edges


def process_map_nodes(spark: SparkSession, tables_dir: str, top_k: int = TOP_VARIANTS,
                      min_freq: int = MIN_EDGE_FREQUENCY) -> DataFrame:
    _, nodes = D.process_map(events(spark, tables_dir), "event", top_k, min_freq,
                             options=sequence_options(spark, tables_dir))
    return nodes


def case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants_of(events(spark, tables_dir), options=sequence_options(spark, tables_dir))


def top_variants(spark: SparkSession, tables_dir: str, k: int = TOP_VARIANTS) -> DataFrame:
    return D.ranked_variants(events(spark, tables_dir), k, options=sequence_options(spark, tables_dir))[0]


def top_variant_cases(spark: SparkSession, tables_dir: str, k: int = TOP_VARIANTS) -> DataFrame:
    return D.ranked_variants(events(spark, tables_dir), k, options=sequence_options(spark, tables_dir))[1]


def start_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.start_activity(events(spark, tables_dir))


def transition_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.transition_probabilities(D.dfg(_trans(spark, tables_dir)))


def markov_top_next(spark: SparkSession, tables_dir: str, k: int = MARKOV_TOP_K) -> DataFrame:
    ev = events(spark, tables_dir)
    chain = M.transition_probabilities(D.dfg(D.transitions(ev, options=sequence_options(spark, tables_dir))))
    return M.markov_top_next(D.last_events(ev), chain, k)


def case_trace(spark: SparkSession, tables_dir: str, case_id: str | None = None) -> DataFrame:
    """Every case's events in case order with their 1-based position."""
    ev = events(spark, tables_dir)
    if case_id:
        ev = ev.where(F.col("case_id") == case_id)
    return case_sequence(ev, options=sequence_options(spark, tables_dir)).select(
        "log_id", "case_id", "position", "event_seq", "event",
                                    "start_ts", "end_ts", "duration_min")


# Teams kept by the timeline view's default filter.
TIMELINE_TEAMS = ["intake", "plan review"]


def case_timeline(spark: SparkSession, tables_dir: str, teams: list[str] | None = None) -> DataFrame:
    """Gantt rows per case after the team filter, positions renumbered among kept events."""
    ev = filter_teams(events(spark, tables_dir), TIMELINE_TEAMS if teams is None else teams)
    seq = case_sequence(ev, options=sequence_options(spark, tables_dir))
    return seq.select("log_id", "case_id", "position", "event", "start_ts", "end_ts",
                      (F.col("duration_us") / F.lit(1_000_000.0)).alias("duration_sec"))


# The catch-all case of unmatched intake events, shown by default where one case is asked for.
DEFAULT_CASE = "PA-000000000"
# Default filters of the single-case timeline.
TIMELINE_EVENTS = ["Zoning Review", "Site Inspection", "Review, Senior"]
TIMELINE_CASE_TEAMS = ["plan review", "field inspection"]
TIMELINE_RANGE = ("2024-01-01", "2024-06-30")


def case_trace_one(spark: SparkSession, tables_dir: str, case_id: str = DEFAULT_CASE) -> DataFrame:
    """All columns of one case's events in case order, in every live log that has the case."""
    ev = flagged_events(spark, tables_dir, ["cost", "note"]).where(F.col("case_id") == F.lit(case_id))
    return case_sequence(ev, options=sequence_options(spark, tables_dir)).select(
        "log_id", "case_id", "position", "event_seq", "event", "activity", "task", "system_name", "user_name",
        "team", "start_ts", "end_ts", "duration_min", "cost", "note")


def filtered_case_timeline(
    spark: SparkSession, tables_dir: str, case_id: str = DEFAULT_CASE, types: list[str] = TIMELINE_EVENTS,
    teams: list[str] = TIMELINE_CASE_TEAMS, start: tuple[str | None, str | None] = TIMELINE_RANGE,
) -> DataFrame:
    """Gantt rows of one case after the type, team and date filters, positions renumbered among kept events."""
    ev = filter_teams(filter_event_types(filter_case(events(spark, tables_dir), case_id), types), teams)
    seq = case_sequence(filter_start_range(ev, *start), options=sequence_options(spark, tables_dir))
    return seq.select("log_id", "case_id", "position", "event_seq", "event", "team", "start_ts", "end_ts",
                      (F.col("duration_us") / F.lit(1_000_000.0)).alias("duration_sec"))


def conformance_check(spark: SparkSession, tables_dir: str, list_name: str = "main") -> DataFrame:
    """Every case against a named list of allowed paths: allowed share and first departure."""
    model = read_path_choices(spark, tables_dir).where(F.col("list_name") == list_name)
    return D.conformance(events(spark, tables_dir), model, sequence_options(spark, tables_dir))


def process_map_elements(spark: SparkSession, tables_dir: str, label: str = "activity",
                         list_name: str = "coarse") -> DataFrame:
    """Edges and nodes of the process map at a label level, restricted to a named list of paths.

    A list without pairs restricts nothing.
    """
    pairs = read_path_choices(spark, tables_dir).where(F.col("list_name") == list_name)
    edges, nodes = D.process_map(
        events(spark, tables_dir), label, TOP_VARIANTS, MIN_EDGE_FREQUENCY, None if pairs.isEmpty() else pairs,
        sequence_options(spark, tables_dir))
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return edges.select("log_id", F.lit("edge").alias("element"), "source", "target", "frequency").union(
        nodes.select("log_id", F.lit("node"), "label", no_text, no_number))


def truncate_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    seq = case_sequence(events(spark, tables_dir), options=sequence_options(spark, tables_dir))
    out = truncate_op(seq, read_prefix_cuts(spark, tables_dir))
    return out.select("log_id", "case_id", "event_seq", "position")


# Expected-result SQL (DuckDB) for the jobs above, as tests of them.
CASE_TRACE_ONE_SQL = SEQUENCE_SQL + f"""
SELECT log_id, case_id, position, event_seq, event, activity, task, system_name, user_name, team,
       start_ts, end_ts, duration_min, cost, note FROM seq WHERE case_id = '{DEFAULT_CASE}'"""

FILTERED_CASE_TIMELINE_SQL = PREPARED_EVENTS_SQL + f"""
SELECT log_id, case_id, row_number() OVER (PARTITION BY log_id ORDER BY start_ts, event_seq) AS position,
       event_seq, event, team, start_ts, end_ts, duration_us / 1000000.0::DOUBLE AS duration_sec
FROM events WHERE case_id = '{DEFAULT_CASE}' AND event IN ('Zoning Review', 'Site Inspection', 'Review, Senior')
  AND team IN ('plan review', 'field inspection')
  AND start_ts BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'"""

CONFORMANCE_CHECK_SQL = SEQUENCE_SQL + """,
allowed AS (SELECT DISTINCT source, target FROM path_choices WHERE list_name = 'main'),
hops AS (
  SELECT s.log_id, s.case_id, s.position, s.event, s.next_label, a.source IS NOT NULL AS ok,
         next_seq IS NOT NULL AND event IS NOT NULL AND next_label IS NOT NULL AS hop
  FROM seq s LEFT JOIN allowed a ON s.event = a.source AND s.next_label = a.target)
SELECT log_id, case_id, count(*) FILTER (hop) AS n_transitions, count(*) FILTER (hop AND ok) AS n_conforming,
       (count(*) FILTER (hop AND ok))::DOUBLE / nullif(count(*) FILTER (hop), 0) AS fitness,
       arg_min(event, position) FILTER (hop AND NOT ok) AS first_source,
       arg_min(next_label, position) FILTER (hop AND NOT ok) AS first_target
FROM hops GROUP BY ALL"""

PROCESS_MAP_ELEMENTS_SQL = PREPARED_EVENTS_SQL + """,
labels AS (
  SELECT log_id, case_id, activity AS source, lead(activity) OVER w AS target
  FROM events WINDOW w AS (PARTITION BY log_id, case_id ORDER BY start_ts NULLS LAST, event_seq)),
variants AS (
  SELECT log_id, case_id, list(activity ORDER BY start_ts IS NULL, start_ts, event_seq) AS variant
  FROM events GROUP BY ALL),
top AS (
  SELECT log_id, variant FROM variants GROUP BY log_id, variant
  QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY count(*) DESC, variant ASC) <= 3),
edges AS (
  SELECT l.log_id, source, target, count(*) AS frequency
  FROM labels l JOIN variants v ON l.log_id = v.log_id AND l.case_id = v.case_id
  JOIN top t ON t.log_id = v.log_id AND t.variant = v.variant
  WHERE source IS NOT NULL AND target IS NOT NULL
    AND (source, target) IN (SELECT (source, target) FROM path_choices WHERE list_name = 'coarse')
  GROUP BY ALL HAVING count(*) >= 10)
SELECT log_id, 'edge' AS element, source, target, frequency FROM edges
UNION ALL SELECT log_id, 'node', label, NULL, NULL FROM (
  SELECT log_id, source AS label FROM edges UNION SELECT log_id, target FROM edges)"""

TRANSITIONS_SQL = SEQUENCE_SQL + """
SELECT log_id, case_id, event_seq, next_seq, source, target,
       transition_us / 60000000.0::DOUBLE AS transition_min FROM trans"""

DFG_SQL = SEQUENCE_SQL + """
SELECT log_id, source, target, count(*) AS frequency FROM trans GROUP BY ALL"""

PATH_PERFORMANCE_SQL = SEQUENCE_SQL + f"""
SELECT log_id, source, target, count(*) AS frequency,
       {mean_sql('transition_us', '60000000.0')} AS mean_transition_min
FROM trans GROUP BY ALL"""

PATH_BOTTLENECKS_SQL = SEQUENCE_SQL + f"""
SELECT *, frequency * mean_transition_min AS score FROM (
  SELECT log_id, source, target, count(*) AS frequency,
         {mean_sql('transition_us', '60000000.0')} AS mean_transition_min
  FROM trans GROUP BY ALL)"""

BOTTLENECK_REPORT_SQL = SEQUENCE_SQL + f""",
acts AS (
  SELECT log_id, event, count(*) AS frequency, {mean_sql('duration_us', '60000000.0')} AS mean_min
  FROM events WHERE event IS NOT NULL GROUP BY ALL),
paths AS (
  SELECT log_id, source, target, count(*) AS frequency,
         {mean_sql('transition_us', '60000000.0')} AS mean_min
  FROM trans GROUP BY ALL)
SELECT 'activity' AS kind, log_id, event AS source, NULL::VARCHAR AS target, frequency, mean_min,
       frequency * mean_min AS score FROM acts
UNION ALL
SELECT 'path', log_id, source, target, frequency, mean_min, frequency * mean_min FROM paths"""

WAITING_TIMES_SQL = SEQUENCE_SQL + """
SELECT log_id, case_id, event_seq, source, target, wait_us / 1000000.0::DOUBLE AS wait_sec FROM trans"""

PERFORMANCE_DFG_SQL = SEQUENCE_SQL + f"""
SELECT log_id, source, target, count(*) AS frequency,
       {mean_sql('wait_us', '1000000.0')} AS mean_wait_sec,
       quantile_cont(wait_us / 1000000.0::DOUBLE, 0.5) AS median_wait_sec,
       min(wait_us) / 1000000.0::DOUBLE AS min_wait_sec,
       max(wait_us) / 1000000.0::DOUBLE AS max_wait_sec
FROM trans GROUP BY ALL"""

WEIGHTED_BOTTLENECKS_SQL = SEQUENCE_SQL + f"""
SELECT log_id, source, target, frequency, mean_wait_sec,
       0.6::DOUBLE * mean_wait_sec + 0.4::DOUBLE * frequency AS score FROM (
  SELECT log_id, source, target, count(*) AS frequency,
         {mean_sql('wait_us', '1000000.0')} AS mean_wait_sec
  FROM trans GROUP BY ALL)"""

EDGES_MIN_FREQUENCY_SQL = SEQUENCE_SQL + """
SELECT log_id, source, target, count(*) AS frequency FROM trans GROUP BY ALL HAVING count(*) >= 10"""

EDGES_ALLOW_LIST_SQL = SEQUENCE_SQL + """
SELECT log_id, source, target, count(*) AS frequency FROM trans
WHERE (source, target) IN (SELECT (source, target) FROM path_choices WHERE list_name = 'odd_labels')
GROUP BY ALL"""

DFG_NODES_SQL = SEQUENCE_SQL + """,
edges AS (SELECT log_id, source, target FROM trans GROUP BY ALL HAVING count(*) >= 10)
SELECT log_id, source AS label FROM edges UNION SELECT log_id, target FROM edges"""

CASE_VARIANTS_SQL = SEQUENCE_SQL + """
SELECT log_id, case_id, list(event ORDER BY position) AS variant FROM seq GROUP BY ALL"""

_VARIANTS = SEQUENCE_SQL + """,
variants AS (SELECT log_id, case_id, list(event ORDER BY position) AS variant FROM seq GROUP BY ALL),
counted AS (SELECT log_id, variant, count(*) AS n_cases FROM variants GROUP BY log_id, variant),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY n_cases DESC, variant ASC) AS rank
  FROM counted),
top AS (SELECT * FROM ranked WHERE rank <= 3)"""

TOP_VARIANTS_SQL = _VARIANTS + """
SELECT log_id, CAST(rank AS INTEGER) AS rank, variant, n_cases FROM top"""

TOP_VARIANT_CASES_SQL = _VARIANTS + """
SELECT v.log_id, v.case_id, CAST(t.rank AS INTEGER) AS rank
FROM variants v JOIN top t ON v.log_id = t.log_id AND v.variant = t.variant"""

PROCESS_MAP_NODES_SQL = _VARIANTS + """,
edges AS (
  SELECT t.log_id, source, target
  FROM trans t JOIN (SELECT v.log_id, v.case_id FROM variants v JOIN top USING (log_id, variant)) c
    ON t.log_id = c.log_id AND t.case_id = c.case_id
  GROUP BY ALL HAVING count(*) >= 10)
SELECT log_id, source AS label FROM edges UNION SELECT log_id, target FROM edges"""

PROCESS_MAP_SQL = _VARIANTS + """
SELECT t.log_id, source, target, count(*) AS frequency
FROM trans t JOIN (SELECT v.log_id, v.case_id FROM variants v JOIN top USING (log_id, variant)) c
  ON t.log_id = c.log_id AND t.case_id = c.case_id
GROUP BY ALL HAVING count(*) >= 10"""

START_ACTIVITY_SQL = SEQUENCE_SQL + """,
firsts AS (
  SELECT log_id, case_id, arg_min(event, (start_ts IS NULL, start_ts, event_seq)) AS label
  FROM events WHERE event IS NOT NULL GROUP BY ALL),
counts AS (SELECT log_id, label, count(*) AS n FROM firsts GROUP BY ALL)
SELECT log_id, label AS start_activity, n AS n_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY n DESC, label) AS r FROM counts) WHERE r = 1"""

_CHAIN = SEQUENCE_SQL + """,
edges AS (SELECT log_id, source, target, count(*) AS frequency FROM trans GROUP BY ALL),
chain AS (
  SELECT *, frequency / sum(frequency) OVER (PARTITION BY log_id, source) AS probability FROM edges)"""

TRANSITION_PROBABILITIES_SQL = _CHAIN + """
SELECT log_id, source, target, frequency, probability FROM chain"""

MARKOV_TOP_NEXT_SQL = _CHAIN + """,
lasts AS (SELECT log_id, case_id, event AS last_event FROM seq WHERE position = case_len),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_id, source ORDER BY probability DESC, target) AS rank
  FROM chain)
SELECT l.log_id, l.case_id, l.last_event, CAST(r.rank AS INTEGER) AS rank, r.target AS next_event,
       r.probability
FROM lasts l JOIN ranked r ON l.log_id = r.log_id AND l.last_event = r.source WHERE r.rank <= 3"""

CASE_TRACE_SQL = SEQUENCE_SQL + """
SELECT log_id, case_id, position, event_seq, event, start_ts, end_ts, duration_min FROM seq"""

CASE_TIMELINE_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, case_id,
       row_number() OVER (PARTITION BY log_id, case_id ORDER BY start_ts ASC NULLS LAST, event_seq)
         AS position,
       event, start_ts, end_ts, duration_us / 1000000.0::DOUBLE AS duration_sec
FROM events WHERE team IN ('intake', 'plan review')"""

TRUNCATE_CASES_SQL = SEQUENCE_SQL + r""",
cuts AS (
  SELECT s.log_id, s.case_id, min(least(greatest(c.k, 1), s.case_len)) AS k
  FROM prefix_cuts c
  JOIN (SELECT DISTINCT log_id, case_id, case_len FROM seq) s
    ON s.log_id = c.log_id AND s.case_id = nullif(regexp_replace(c.case_ref, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '')
  WHERE c.k IS NOT NULL GROUP BY ALL)
SELECT s.log_id, s.case_id, s.event_seq, s.position
FROM seq s LEFT JOIN cuts c USING (log_id, case_id)
WHERE c.k IS NULL OR s.position <= c.k"""


def rework_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases in which an activity repeats, directly or after other activities."""
    return D.rework(events(spark, tables_dir), _trans(spark, tables_dir))


def activity_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source by target frequencies of each log, zeros included, for heat maps."""
    return D.transition_matrix(D.dfg(_trans(spark, tables_dir)))


def longest_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the time of the ten longest cases of every log went: work and waiting by activity."""
    return D.longest_cases(events(spark, tables_dir), options=sequence_options(spark, tables_dir))


LONGEST_CASES_SQL = SEQUENCE_SQL + """,
spans AS (
  SELECT log_id, case_id, (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60000000.0::DOUBLE AS span_min
  FROM events GROUP BY ALL
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY span_min DESC, case_id) AS rank
  FROM spans WHERE span_min IS NOT NULL QUALIFY rank <= 10
),
work AS (
  SELECT log_id, case_id, event, count(*) AS n_events, coalesce(sum(duration_us), 0) / 60000000.0::DOUBLE AS work_min
  FROM events WHERE event IS NOT NULL GROUP BY ALL
),
waits AS (
  SELECT log_id, case_id, source AS event, coalesce(sum(wait_us), 0) / 60000000.0::DOUBLE AS wait_min
  FROM trans GROUP BY ALL
)
SELECT log_id, rank, case_id, event, span_min, n_events, work_min, coalesce(wait_min, 0) AS wait_min
FROM top JOIN work USING (log_id, case_id) LEFT JOIN waits USING (log_id, case_id, event)"""
