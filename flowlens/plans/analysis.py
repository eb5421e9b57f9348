"""Jobs of the analysis pages: case and activity statistics, filters, charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import activities as A
from flowlens.operators import cases as C
from flowlens.operators import discovery as D
from flowlens.operators import distributions as X
from flowlens.operators import events as E
from flowlens.operators.workload import team_workload as workload_of_teams
from flowlens.plans.common import PREPARED_EVENTS_SQL, events, flagged_events, mean_sql, sequence_options
from flowlens.session import stored

# Case filter defaults of the case explorer.
SPAN_BOUNDS_MIN = (60.0, 43200.0)
EVENT_COUNT_BOUNDS = (5, 12)
SYSTEM = "fieldmate"
USER = "u0007"
DATE_BOUNDS = ("2024-03-01", "2024-03-31")
COMBINED_CRITERIA = C.CaseCriteria(
    min_span_min=60.0, max_span_min=43200.0, min_events=2, max_events=40,
    system="caseflow", user="u0001", start_lo="2024-01-01", end_hi="2024-12-31")

# Event filter defaults of the analysis page.
EVENT_TYPES = ["Zoning Review", "Site Inspection", "Review, Senior"]
TEAMS = ["plan review", "revenue"]
CASE_ID = "PA-000000000"
START_RANGE = ("2023-06-01", "2023-06-30")
ANALYSIS_TEAMS = ["intake", "plan review", "revenue"]
ANALYSIS_RANGE = ("2024-01-01", "2024-06-30")


def cases_by_duration(spark: SparkSession, tables_dir: str, bounds=SPAN_BOUNDS_MIN) -> DataFrame:
    lo, hi = bounds
    return C.filter_cases(events(spark, tables_dir), C.CaseCriteria(min_span_min=lo, max_span_min=hi))


def cases_by_event_count(spark: SparkSession, tables_dir: str, bounds=EVENT_COUNT_BOUNDS) -> DataFrame:
    lo, hi = bounds
    return C.filter_cases(events(spark, tables_dir), C.CaseCriteria(min_events=lo, max_events=hi))


def cases_by_system(spark: SparkSession, tables_dir: str, system: str = SYSTEM) -> DataFrame:
    return C.filter_cases(events(spark, tables_dir), C.CaseCriteria(system=system))


def cases_by_user(spark: SparkSession, tables_dir: str, user: str = USER) -> DataFrame:
    return C.filter_cases(events(spark, tables_dir), C.CaseCriteria(user=user))


def cases_by_date(spark: SparkSession, tables_dir: str, bounds=DATE_BOUNDS) -> DataFrame:
    lo, hi = bounds
    return C.filter_cases(events(spark, tables_dir), C.CaseCriteria(start_lo=lo, end_hi=hi))


def filter_cases(spark: SparkSession, tables_dir: str, criteria: C.CaseCriteria = COMBINED_CRITERIA) -> DataFrame:
    return C.filter_cases(events(spark, tables_dir), criteria)


def case_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.case_spans(events(spark, tables_dir))


def case_work_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.case_work_time(events(spark, tables_dir))


def case_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.case_event_counts(events(spark, tables_dir))


def case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.case_summary(events(spark, tables_dir))


def list_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.list_cases(events(spark, tables_dir))


def filter_event_types(spark: SparkSession, tables_dir: str, types=EVENT_TYPES) -> DataFrame:
    return E.filter_event_types(events(spark, tables_dir), types).select("log_id", "event_seq", "event")


def filter_teams(spark: SparkSession, tables_dir: str, teams=TEAMS) -> DataFrame:
    return E.filter_teams(events(spark, tables_dir), teams).select("log_id", "event_seq", "team")


def filter_case(spark: SparkSession, tables_dir: str, case_id: str = CASE_ID) -> DataFrame:
    return E.filter_case(events(spark, tables_dir), case_id).select("log_id", "event_seq", "case_id")


def filter_start_range(spark: SparkSession, tables_dir: str, bounds=START_RANGE) -> DataFrame:
    lo, hi = bounds
    return E.filter_start_range(events(spark, tables_dir), lo, hi).select("log_id", "event_seq", "start_ts")


def drop_incomplete_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.drop_incomplete_events(events(spark, tables_dir)).select("log_id", "event_seq")


def trim_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.trim_durations(events(spark, tables_dir)).select("log_id", "event_seq", "duration_min")


def trim_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.trim_timestamps(events(spark, tables_dir)).select("log_id", "event_seq", "start_ts")


def analysis_filtered_events(spark: SparkSession, tables_dir: str, teams=ANALYSIS_TEAMS,
                             date_range=ANALYSIS_RANGE, event_types=None, case_id=None) -> DataFrame:
    """Events left by the analysis page's filters (applied before any pairing)."""
    ev = events(spark, tables_dir)
    ev = E.filter_event_types(ev, event_types)
    ev = E.filter_teams(ev, teams)
    ev = E.filter_case(ev, case_id)
    return E.filter_start_range(ev, *date_range)


def filtered_analysis(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Path bottlenecks of the filtered events (see ``filtered_analysis_report`` for all parts)."""
    ev = analysis_filtered_events(spark, tables_dir, **filters)
    return D.path_bottlenecks(D.transitions(ev, options=sequence_options(spark, tables_dir)))


def filtered_analysis_report(spark: SparkSession, tables_dir: str, **filters) -> dict[str, DataFrame]:
    """Case KPIs, activity performance and path bottlenecks of one filtered event set."""
    ev = analysis_filtered_events(spark, tables_dir, **filters)
    return {
        "kpis": A.log_kpis(ev),
        "activities": A.activity_performance(ev),
        "paths": D.path_bottlenecks(D.transitions(ev, options=sequence_options(spark, tables_dir))),
    }


def filtered_analysis_tables(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Case KPIs of each log and performance of each activity on the filtered events, as one table."""
    ev = analysis_filtered_events(spark, tables_dir, **filters)
    work = F.sum(F.col("duration_us").cast("decimal(20,0)")).cast("double") / 60_000_000
    total, cases = F.coalesce(work, F.lit(0.0)), F.count_distinct("case_id")
    kpis = ev.groupBy("log_id").agg(
        cases.alias("n_cases"), F.count(F.lit(1)).alias("frequency"), (total / cases).alias("mean_min"),
        total.alias("total_min"))
    timed = F.nullif(F.count("duration_us"), F.lit(0))
    activities = ev.where("event IS NOT NULL").groupBy("log_id", "event").agg(
        F.lit(None).cast("bigint").alias("n_cases"), F.count(F.lit(1)).alias("frequency"),
        (work / timed).alias("mean_min"), total.alias("total_min"))
    columns = ["kind", "log_id", "event", "n_cases", "frequency", "mean_min", "total_min"]
    return kpis.withColumns({"kind": F.lit("log"), "event": F.lit(None).cast("string")}).select(*columns) \
        .union(activities.withColumn("kind", F.lit("activity")).select(*columns))


def log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.log_summary(flagged_events(spark, tables_dir))


def log_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.log_kpis(events(spark, tables_dir))


def activity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_frequency(events(spark, tables_dir))


def activity_mean_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_mean_duration(events(spark, tables_dir))


def activity_duration_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_duration_range(events(spark, tables_dir))


def activity_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_performance(events(spark, tables_dir))


def activity_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_duration_stats(events(spark, tables_dir))


def activity_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_contribution(events(spark, tables_dir))


def activity_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_bottlenecks(events(spark, tables_dir))


def system_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.system_frequency(events(spark, tables_dir))


def system_mean_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.system_mean_duration(events(spark, tables_dir))


def approx_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_activity_quantiles(events(spark, tables_dir))


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.filter_domains(events(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.duration_histogram(X.trim_durations(events(spark, tables_dir)))


def _chart_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What charts need of each event, stored, since their steps read the events many times."""
    chosen = events(spark, tables_dir).select("log_id", "event", "start_ts", "duration_us", "duration_min")
    return stored(chosen, "chart-events")


def duration_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.duration_box_stats(X.trim_durations(_chart_events(spark, tables_dir)))


def daily_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.daily_event_volume(X.trim_timestamps(events(spark, tables_dir)))


def analysis_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All chart data of the analysis page in one long table.

    ``chart`` names the chart; ``key`` is the event label, histogram bin or
    day; ``n`` and ``value``/``value2`` carry the numbers (box rows put the
    median in ``value`` and the IQR in ``value2``).
    """
    ev = _chart_events(spark, tables_dir)
    trimmed = X.trim_durations(ev)
    freq = A.activity_frequency(ev).select(
        F.lit("event_frequency").alias("chart"), "log_id", F.col("event").alias("key"), "n",
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("value2"))
    hist = X.duration_histogram(trimmed).select(
        F.lit("duration_histogram").alias("chart"), "log_id", F.col("bin").cast("string").alias("key"),
        "n", F.col("bin_lo").alias("value"), F.col("bin_hi").alias("value2"))
    box = X.duration_box_stats(trimmed).select(
        F.lit("duration_box").alias("chart"), "log_id", F.col("event").alias("key"), "n",
        F.col("median").alias("value"), (F.col("q3") - F.col("q1")).alias("value2"))
    daily = X.daily_event_volume(X.trim_timestamps(ev)).select(
        F.lit("daily_volume").alias("chart"), "log_id", F.col("day").cast("string").alias("key"), "n",
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("value2"))
    return freq.unionByName(hist).unionByName(box).unionByName(daily)


# Expected-result SQL (DuckDB) for the jobs above, as tests of them.
_CASE_AGG = PREPARED_EVENTS_SQL + """,
cases AS (
  SELECT log_id, case_id,
         (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60000000.0::DOUBLE AS span_min,
         count(*) AS n,
         bool_or(coalesce(system_name = '@system@', false)) AS on_system,
         bool_or(coalesce(user_name = '@user@', false)) AS by_user,
         max(start_ts) AS last_start, min(end_ts) AS first_end
  FROM events GROUP BY ALL)
SELECT log_id, case_id FROM cases WHERE """


def _case_agg(system: str, user: str) -> str:
    return _CASE_AGG.replace("@system@", system).replace("@user@", user)


CASES_BY_DURATION_SQL = _case_agg("", "") + "span_min >= 60 AND span_min <= 43200"
CASES_BY_EVENT_COUNT_SQL = _case_agg("", "") + "n >= 5 AND n <= 12"
CASES_BY_SYSTEM_SQL = _case_agg("fieldmate", "") + "on_system"
CASES_BY_USER_SQL = _case_agg("", "u0007") + "by_user"
CASES_BY_DATE_SQL = _case_agg("", "") + (
    "last_start >= TIMESTAMP '2024-03-01' AND first_end <= TIMESTAMP '2024-03-31'")
FILTER_CASES_SQL = _case_agg("caseflow", "u0001") + (
    "span_min >= 60 AND span_min <= 43200 AND n >= 2 AND n <= 40 AND on_system AND by_user "
    "AND last_start >= TIMESTAMP '2024-01-01' AND first_end <= TIMESTAMP '2024-12-31'")

CASE_SPANS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, case_id, min(start_ts) AS first_start, max(end_ts) AS last_end,
       (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60000000.0::DOUBLE AS span_min,
       (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 1000000.0::DOUBLE AS span_sec,
       count(*) AS n_rows, count(event) AS n_events
FROM events GROUP BY ALL"""

CASE_WORK_TIME_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, case_id, coalesce(CAST(sum(duration_us) AS DOUBLE) / 60000000.0::DOUBLE, 0.0) AS work_min,
       min(start_ts) AS first_start, max(end_ts) AS last_end, count(event) AS n_events
FROM events GROUP BY ALL"""

CASE_EVENT_COUNTS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, case_id, count(event) AS n_events FROM events GROUP BY ALL"""

CASE_SUMMARY_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, case_id,
       (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60000000.0::DOUBLE AS span_min,
       count(*) AS n_rows, count(DISTINCT event) AS n_labels,
       list_sort(list_distinct(list(system_name))) AS systems,
       list_sort(list_distinct(list(user_name))) AS users
FROM events GROUP BY ALL"""

LIST_CASES_SQL = PREPARED_EVENTS_SQL + """
SELECT DISTINCT log_id, case_id FROM events"""

FILTER_EVENT_TYPES_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, event_seq, event FROM events
WHERE event IN ('Zoning Review', 'Site Inspection', 'Review, Senior')"""

FILTER_TEAMS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, event_seq, team FROM events WHERE team IN ('plan review', 'revenue')"""

FILTER_CASE_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, event_seq, case_id FROM events WHERE case_id = 'PA-000000000'"""

FILTER_START_RANGE_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, event_seq, start_ts FROM events
WHERE start_ts BETWEEN TIMESTAMP '2023-06-01' AND TIMESTAMP '2023-06-30'"""

DROP_INCOMPLETE_EVENTS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, event_seq FROM events
WHERE event IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL"""

_TRIMMED = PREPARED_EVENTS_SQL + """,
vals AS (SELECT * FROM events WHERE duration_us >= 0),
thr AS (SELECT log_id, quantile_cont(duration_us, 0.99) AS thr_us FROM vals GROUP BY ALL),
trimmed AS (SELECT v.* FROM vals v JOIN thr USING (log_id) WHERE v.duration_us <= thr.thr_us)"""

TRIM_DURATIONS_SQL = _TRIMMED + """
SELECT log_id, event_seq, duration_min FROM trimmed"""

_TRIMMED_STARTS = PREPARED_EVENTS_SQL + """,
starts AS (SELECT *, epoch_us(start_ts) AS start_us FROM events WHERE start_ts IS NOT NULL),
q AS (SELECT log_id, quantile_cont(start_us, 0.01) AS lo, quantile_cont(start_us, 0.99) AS hi
      FROM starts GROUP BY ALL),
kept AS (SELECT s.* FROM starts s JOIN q USING (log_id) WHERE s.start_us BETWEEN q.lo AND q.hi)"""

TRIM_TIMESTAMPS_SQL = _TRIMMED_STARTS + """
SELECT log_id, event_seq, start_ts FROM kept"""

FILTERED_ANALYSIS_SQL = PREPARED_EVENTS_SQL + f""",
kept AS (
  SELECT * FROM events WHERE team IN ('intake', 'plan review', 'revenue')
     AND start_ts BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'),
seq AS (
  SELECT *, lead(event_seq) OVER w AS next_seq, lead(event) OVER w AS next_label,
         lead(start_ts) OVER w AS next_start
  FROM kept WINDOW w AS (PARTITION BY log_id, case_id ORDER BY start_ts ASC NULLS LAST, event_seq)),
trans AS (
  SELECT log_id, event AS source, next_label AS target,
         epoch_us(next_start) - epoch_us(start_ts) AS transition_us
  FROM seq WHERE next_seq IS NOT NULL AND event IS NOT NULL AND next_label IS NOT NULL)
SELECT *, frequency * mean_transition_min AS score FROM (
  SELECT log_id, source, target, count(*) AS frequency,
         {mean_sql('transition_us', '60000000.0')} AS mean_transition_min
  FROM trans GROUP BY ALL)"""

LOG_SUMMARY_SQL = PREPARED_EVENTS_SQL + f""",
cases AS (
  SELECT log_id, case_id, count(*) AS n, epoch_us(max(end_ts)) - epoch_us(min(start_ts)) AS span_us
  FROM events GROUP BY ALL),
flags AS (
  SELECT log_id, bool_or(has_user) AS has_user, bool_or(has_system) AS has_system,
         count(DISTINCT user_name) AS u, count(DISTINCT system_name) AS s
  FROM events GROUP BY ALL)
SELECT c.log_id, count(*) AS n_cases,
       CASE WHEN any_value(f.has_user) THEN any_value(f.u) END AS n_users,
       CASE WHEN any_value(f.has_system) THEN any_value(f.s) END AS n_systems,
       sum(n)::BIGINT AS n_events,
       round({mean_sql('span_us', '60000000.0')}, 2) AS mean_span_min,
       round(quantile_cont(span_us / 60000000.0::DOUBLE, 0.5), 2) AS median_span_min
FROM cases c JOIN flags f USING (log_id) GROUP BY c.log_id"""

LOG_KPIS_SQL = PREPARED_EVENTS_SQL + """,
cases AS (SELECT log_id, case_id, count(*) AS n, coalesce(sum(duration_us), 0) AS work_us
          FROM events GROUP BY ALL)
SELECT log_id, count(*) AS n_cases, sum(n)::BIGINT AS n_events,
       (CAST(sum(work_us) AS DOUBLE) / CAST(count(*) AS DOUBLE)) / 60000000.0::DOUBLE AS mean_work_min
FROM cases GROUP BY ALL"""

_BY_EVENT = """
SELECT log_id, event, {cols} FROM events WHERE event IS NOT NULL GROUP BY ALL"""
_MEAN_MIN = mean_sql("duration_us", "60000000.0")

ACTIVITY_FREQUENCY_SQL = PREPARED_EVENTS_SQL + _BY_EVENT.format(cols="count(*) AS n")
ACTIVITY_MEAN_DURATION_SQL = PREPARED_EVENTS_SQL + _BY_EVENT.format(cols=f"{_MEAN_MIN} AS mean_min")
ACTIVITY_DURATION_RANGE_SQL = PREPARED_EVENTS_SQL + _BY_EVENT.format(
    cols=f"count(*) AS frequency, {_MEAN_MIN} AS mean_min, min(duration_us) / 60000000.0::DOUBLE AS min_min, "
    "max(duration_us) / 60000000.0::DOUBLE AS max_min")
ACTIVITY_PERFORMANCE_SQL = PREPARED_EVENTS_SQL + _BY_EVENT.format(
    cols=f"count(*) AS frequency, {_MEAN_MIN} AS mean_min, "
    "coalesce(CAST(sum(duration_us) AS DOUBLE) / 60000000.0::DOUBLE, 0.0) AS total_min")
ACTIVITY_DURATION_STATS_SQL = PREPARED_EVENTS_SQL + _BY_EVENT.format(
    cols=f"count(duration_us) AS n, {mean_sql('duration_us', '1000000.0')} AS mean_sec, "
    "quantile_cont(duration_us / 1000000.0::DOUBLE, 0.5) AS median_sec, "
    "min(duration_us) / 1000000.0::DOUBLE AS min_sec, max(duration_us) / 1000000.0::DOUBLE AS max_sec, "
    "coalesce(CAST(sum(duration_us) AS DOUBLE) / 1000000.0::DOUBLE, 0.0) AS total_sec")
ACTIVITY_BOTTLENECKS_SQL = PREPARED_EVENTS_SQL + f"""
SELECT *, frequency * mean_min AS score FROM (
  SELECT log_id, event, count(*) AS frequency, {_MEAN_MIN} AS mean_min
  FROM events WHERE event IS NOT NULL GROUP BY ALL)"""

ACTIVITY_CONTRIBUTION_SQL = PREPARED_EVENTS_SQL + f"""
SELECT log_id, activity,
       CAST(sum(duration_us) AS DOUBLE) / 3600000000.0::DOUBLE AS total_hours,
       {mean_sql('duration_us', '3600000000.0')} AS mean_hours,
       quantile_cont(duration_us / 3600000000.0::DOUBLE, 0.5) AS median_hours,
       quantile_cont(duration_us / 3600000000.0::DOUBLE, 0.9) AS p90_hours,
       count(DISTINCT case_id) AS n_cases
FROM events WHERE activity IS NOT NULL GROUP BY ALL HAVING count(duration_us) > 0"""

SYSTEM_FREQUENCY_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, system_name, count(*) AS n FROM events WHERE system_name IS NOT NULL GROUP BY ALL"""

SYSTEM_MEAN_DURATION_SQL = PREPARED_EVENTS_SQL + f"""
SELECT log_id, system_name, {_MEAN_MIN} AS mean_min FROM events
WHERE system_name IS NOT NULL GROUP BY ALL"""

FILTER_DOMAINS_SQL = PREPARED_EVENTS_SQL + """
SELECT log_id, list_sort(list_distinct(list(event))) AS event_types,
       list_sort(list_distinct(list(team))) AS teams, min(start_ts) AS min_start, max(start_ts) AS max_start
FROM events GROUP BY ALL"""

DURATION_HISTOGRAM_SQL = _TRIMMED + """,
rng AS (SELECT log_id, min(duration_min) AS lo, max(duration_min) AS hi FROM trimmed GROUP BY ALL),
binned AS (
  SELECT t.log_id, lo, hi,
         CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor((duration_min - lo) / ((hi - lo) / 40.0::DOUBLE)) AS BIGINT) + 1, 40)
         END AS bin
  FROM trimmed t JOIN rng USING (log_id))
SELECT log_id, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 40.0::DOUBLE) AS bin_lo,
       lo + bin * ((hi - lo) / 40.0::DOUBLE) AS bin_hi, count(*) AS n
FROM binned GROUP BY log_id, bin, lo, hi"""

DURATION_BOX_STATS_SQL = _TRIMMED + """,
labelled AS (SELECT log_id, event, duration_min AS x FROM trimmed WHERE event IS NOT NULL),
counted AS (SELECT log_id, event, count(*) AS n FROM labelled GROUP BY log_id, event),
chosen AS (
  SELECT log_id, event FROM (
    SELECT log_id, event, row_number() OVER (PARTITION BY log_id ORDER BY n DESC, event) AS r
    FROM counted) WHERE r <= 12),
q AS (
  SELECT l.log_id, l.event, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM labelled l JOIN chosen USING (log_id, event) GROUP BY ALL)
SELECT l.log_id, l.event, count(*) AS n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM labelled l JOIN q USING (log_id, event) GROUP BY l.log_id, l.event, q1, median, q3"""

DAILY_EVENT_VOLUME_SQL = _TRIMMED_STARTS + """,
counts AS (SELECT log_id, CAST(start_ts AS DATE) AS day, count(*) AS n FROM kept GROUP BY ALL),
cal AS (
  SELECT log_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT log_id, min(day) AS d0, max(day) AS d1 FROM counts GROUP BY log_id))
SELECT c.log_id, c.day, coalesce(n, 0) AS n FROM cal c LEFT JOIN counts USING (log_id, day)"""



def team_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How busy each team is: work, time with any work running, and the most events at once."""
    return workload_of_teams(events(spark, tables_dir))


TEAM_WORKLOAD_SQL = PREPARED_EVENTS_SQL + """,
running AS (SELECT * FROM events WHERE team IS NOT NULL AND duration_us > 0),
instants AS (
  SELECT log_id, team, moment, sum(change) AS change FROM (
    SELECT log_id, team, start_ts AS moment, 1 AS change FROM running
    UNION ALL SELECT log_id, team, end_ts, -1 FROM running) GROUP BY ALL
),
counted AS (
  SELECT log_id, team, moment, sum(change) OVER w AS parallel, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS lasts
  FROM instants WINDOW w AS (PARTITION BY log_id, team ORDER BY moment)
),
busy AS (
  SELECT log_id, team, sum(lasts) FILTER (parallel > 0) / 60000000.0::DOUBLE AS busy_min,
         max(parallel) AS max_parallel
  FROM counted GROUP BY ALL
),
peaks AS (
  SELECT log_id, team, min(moment) AS peak_start FROM counted JOIN busy USING (log_id, team)
  WHERE parallel = max_parallel GROUP BY ALL
),
work AS (
  SELECT log_id, team, count(*) AS n_events, sum(duration_us) / 60000000.0::DOUBLE AS work_min
  FROM running GROUP BY ALL
)
SELECT log_id, team, n_events, work_min, busy_min, max_parallel, peak_start
FROM work JOIN busy USING (log_id, team) JOIN peaks USING (log_id, team)"""
