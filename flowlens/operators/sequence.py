"""Case order: position, next event and running totals of every event.

Case order is ``start_ts`` ascending with nulls last, then ``event_seq``.

Most cases are small, and one window partitioned by ``(log_id, case_id)``
computes everything after a single hash exchange.  A log can, however, hold a
catch-all case with a large share of all lines; one window partition would
then put that whole case into one task.  Such *hot* cases are found first
with a sample (cheap, bounded), and only they are cut into ordered chunks:

* a chunk is a slice of the case's start-time range (null starts are sliced
  by line number and come last), so chunk order agrees with case order;
* the window runs per ``(log_id, case_id, chunk)``;
* a small summary of the hot cases' chunks (row count, first event, duration
  sum) is ordered per case and gives each chunk its position offset, the event
  that follows its last row and the running total before it.

Results are identical on both paths; tests force the chunked path with a tiny
``chunk_rows``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.timestamps import micros_between
from flowlens.session import checkpoint_dir

CASE_KEYS = ["log_id", "case_id"]


@dataclass(frozen=True)
class SequenceOptions:
    """Tuning of the hot-case handling.

    chunk_rows: target rows per chunk; a case with more rows is cut.
    oversplit: extra chunks per ``chunk_rows`` to absorb bursts in time.
    sample_hits: expected sampled rows of a case at the threshold.
    broadcast_rows: largest hot-case table that is broadcast; a larger one is
        joined by key and left to adaptive skew-join handling.
    max_case_rows: a known upper bound on the rows of any case (for example
        the size of the whole input); at or below ``chunk_rows`` no case can be
        hot and the sampling pass is skipped.
    """

    chunk_rows: int = 1_000_000
    oversplit: int = 4
    sample_hits: int = 64
    broadcast_rows: int = 200_000
    max_case_rows: int | None = None


DEFAULT_OPTIONS = SequenceOptions()


def order_columns() -> list[Column]:
    return [F.col("start_ts").asc_nulls_last(), F.col("event_seq").asc()]


def _wide(col_name: str) -> Column:
    """Microseconds as a decimal, so that sums over a catch-all case cannot overflow."""
    return F.col(col_name).cast("decimal(20,0)")


def order_key(label_col: str, *extra: str) -> Column:
    """A struct whose natural ordering is case order (used by min/max/sort_array)."""
    return F.struct(
        F.col("start_ts").isNull().alias("k0"),
        F.col("start_ts").alias("k1"),
        F.col("event_seq").alias("k2"),
        F.col(label_col).alias("label"),
        *[F.col(c) for c in extra],
    )


def _epoch_us(col: Column) -> Column:
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def may_be_hot(options: SequenceOptions) -> bool:
    """Whether the input is large enough to hold a case above ``chunk_rows``."""
    return options.max_case_rows is None or options.max_case_rows > options.chunk_rows


def hot_cases(events: DataFrame, options: SequenceOptions = DEFAULT_OPTIONS) -> DataFrame | None:
    """Cases with more than ``chunk_rows`` events, with their chunking parameters.

    Returns None when there is none.  Candidates come from a Bernoulli sample
    (a case at the threshold is expected ``sample_hits`` times); their exact
    statistics are then computed with a filtered aggregate.
    """
    if not may_be_hot(options):
        return None
    frac = min(1.0, options.sample_hits / float(options.chunk_rows))
    candidates = (
        events.select(*CASE_KEYS)
        .sample(withReplacement=False, fraction=frac, seed=17)
        .groupBy(*CASE_KEYS).count()
        .where(F.col("count") >= max(1, options.sample_hits // 2))
        .select(*CASE_KEYS)
    )
    n_candidates = candidates.count()
    if n_candidates == 0:
        return None
    cand = F.broadcast(candidates) if n_candidates <= options.broadcast_rows else candidates
    start_us = _epoch_us(F.col("start_ts"))
    null_seq = F.when(F.col("start_ts").isNull(), F.col("event_seq"))
    stats = (
        events.join(cand, CASE_KEYS, "left_semi")
        .groupBy(*CASE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("h_n"),
            F.count("start_ts").alias("h_n_start"),
            F.min(start_us).alias("h_lo_us"),
            F.max(start_us).alias("h_hi_us"),
            F.min(null_seq).alias("h_lo_seq"),
            F.max(null_seq).alias("h_hi_seq"),
        )
        .where(F.col("h_n") > options.chunk_rows)
    )
    per_chunk = float(options.chunk_rows) / options.oversplit
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col("h_n_start") / per_chunk)).cast("bigint")
    n_null = F.greatest(F.lit(1), F.ceil((F.col("h_n") - F.col("h_n_start")) / per_chunk)).cast("bigint")
    stats = (
        stats.withColumn("h_chunks", n_chunks)
        .withColumn("h_width", F.greatest(F.lit(1), F.ceil(
            (F.col("h_hi_us") - F.col("h_lo_us") + 1) / F.col("h_chunks"))).cast("bigint"))
        .withColumn("h_null_chunks", n_null)
        .withColumn("h_seq_width", F.greatest(F.lit(1), F.ceil(
            (F.col("h_hi_seq") - F.col("h_lo_seq") + 1) / F.col("h_null_chunks"))).cast("bigint"))
        .select(*CASE_KEYS, "h_chunks", "h_lo_us", "h_width", "h_null_chunks", "h_lo_seq", "h_seq_width")
    )
    checkpoint_dir(events.sparkSession)
    return stats.checkpoint()  # later reads must all see the same sampled cases


def by_case(cases: DataFrame, options: SequenceOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Hot cases as a side to join by case: broadcast if they are few, since a shuffle by case puts each of them into one task."""
    return F.broadcast(cases) if cases.count() <= options.broadcast_rows else cases


def with_chunks(events: DataFrame, hot: DataFrame, options: SequenceOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Adds ``chunk``: 0 for ordinary cases, an order-preserving slice id for hot ones."""
    side = by_case(hot, options)
    start_us = _epoch_us(F.col("start_ts"))
    timed = F.least(F.floor((start_us - F.col("h_lo_us")) / F.col("h_width")), F.col("h_chunks") - 1)
    untimed = F.col("h_chunks") + F.least(
        F.floor((F.col("event_seq") - F.col("h_lo_seq")) / F.col("h_seq_width")), F.col("h_null_chunks") - 1)
    chunk = (
        F.when(F.col("h_chunks").isNull(), F.lit(0))
        .when(F.col("start_ts").isNotNull(), timed)
        .otherwise(untimed)
        .cast("bigint")
    )
    return (
        events.join(side, CASE_KEYS, "left")
        .withColumn("chunk", chunk)
        .drop("h_chunks", "h_lo_us", "h_width", "h_null_chunks", "h_lo_seq", "h_seq_width")
    )


def case_sequence(
    events: DataFrame,
    label_col: str = "event",
    running_sum: str | None = None,
    options: SequenceOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Events with their place in case order.

    Adds ``position`` (1-based), ``case_len``, ``case_first_start`` (earliest
    start of the case), ``case_last_end`` (latest end), ``next_seq``, ``next_label``, ``next_start_ts`` (null
    for the last event) and, when ``running_sum`` names a numeric column,
    ``run_sum`` (sum over events 1..position, nulls skipped, 0 if none) and
    ``case_sum`` (sum over the whole case).
    """
    hot = hot_cases(events, options)
    if hot is None:
        return _placed(events, CASE_KEYS, label_col, running_sum)
    return _sequence_chunked(events, hot, label_col, running_sum, options)


def _placed(events: DataFrame, keys: list[str], label_col: str, running_sum: str | None) -> DataFrame:
    """``case_sequence``'s columns where each value of ``keys`` is taken as a whole case."""
    w = Window.partitionBy(*keys).orderBy(*order_columns())
    whole = Window.partitionBy(*keys)
    out = (
        events.withColumn("position", F.row_number().over(w).cast("bigint"))
        .withColumn("next_seq", F.lead("event_seq").over(w))
        .withColumn("next_label", F.lead(label_col).over(w))
        .withColumn("next_start_ts", F.lead("start_ts").over(w))
        .withColumn("case_len", F.count(F.lit(1)).over(whole))
        .withColumn("case_first_start", F.min("start_ts").over(whole))
        .withColumn("case_last_end", F.max("end_ts").over(whole))
    )
    if running_sum:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("run_sum", F.coalesce(F.sum(_wide(running_sum)).over(upto), F.lit(0))) \
                 .withColumn("case_sum", F.coalesce(F.sum(_wide(running_sum)).over(whole), F.lit(0)))
    return out


def _chunk_summary(chunked: DataFrame, label_col: str, running_sum: str | None) -> DataFrame:
    """Per chunk of the given cases: what comes before it and after it in its case, and the case's totals."""
    aggs = [
        F.count(F.lit(1)).alias("c_n"),
        F.min(order_key(label_col)).alias("c_first"),
        F.min("start_ts").alias("c_min_start"),
        F.max("end_ts").alias("c_max_end"),
    ]
    if running_sum:
        aggs.append(F.sum(_wide(running_sum)).alias("c_sum"))
    wk = Window.partitionBy(*CASE_KEYS).orderBy("chunk")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*CASE_KEYS)
    columns = {
        "h_before": F.coalesce(F.sum("c_n").over(before), F.lit(0)),
        "h_next": F.lead("c_first").over(wk),
        "h_len": F.sum("c_n").over(whole),
        "h_first_start": F.min("c_min_start").over(whole),
        "h_last_end": F.max("c_max_end").over(whole),
    }
    if running_sum:
        columns |= {"h_run": F.coalesce(F.sum("c_sum").over(before), F.lit(0)),
                    "h_sum": F.coalesce(F.sum("c_sum").over(whole), F.lit(0))}
    return chunked.groupBy(*CASE_KEYS, "chunk").agg(*aggs).select(
        *CASE_KEYS, "chunk", *[column.alias(name) for name, column in columns.items()])


def _sequence_chunked(
    events: DataFrame, hot: DataFrame, label_col: str, running_sum: str | None, options: SequenceOptions
) -> DataFrame:
    """Only chunks of hot cases are summed up and stitched; other cases are whole after the window."""
    keys = [*CASE_KEYS, "chunk"]
    long = events.join(by_case(hot.select(*CASE_KEYS), options), CASE_KEYS, "left_semi")
    chunks = _chunk_summary(with_chunks(long, hot, options), label_col, running_sum).checkpoint()
    local = _placed(with_chunks(events, hot, options), keys, label_col, running_sum)
    last_in_chunk = F.col("next_seq").isNull()
    stitched = {
        "position": F.col("position") + F.coalesce("h_before", F.lit(0)),
        "next_seq": F.coalesce("next_seq", "h_next.k2"),
        "next_label": F.when(last_in_chunk, F.col("h_next.label")).otherwise(F.col("next_label")),
        "next_start_ts": F.when(last_in_chunk, F.col("h_next.k1")).otherwise(F.col("next_start_ts")),
        "case_len": F.coalesce("h_len", "case_len"),
        "case_first_start": F.coalesce("h_first_start", "case_first_start"),
        "case_last_end": F.coalesce("h_last_end", "case_last_end"),
    }
    if running_sum:
        stitched |= {"run_sum": F.col("run_sum") + F.coalesce("h_run", F.lit(0)), "case_sum": F.coalesce("h_sum", "case_sum")}
    out = local.join(by_case(chunks, options), keys, "left").withColumns(stitched)
    return out.drop("chunk", *[x for x in chunks.columns if x.startswith("h_")])


def case_variants(
    events: DataFrame,
    label_col: str = "event",
    options: SequenceOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """``(log_id, case_id, variant)``: the case's labels in case order, nulls kept.

    Sorting happens per case, or per chunk for hot cases whose sorted chunk
    arrays are then concatenated in chunk order.
    """
    hot = hot_cases(events, options)
    if hot is None:
        return small_case_variants(events, label_col)
    return chunked_variants(with_chunks(events, hot, options), label_col)


def small_case_variants(events: DataFrame, label_col: str = "event") -> DataFrame:
    """Variants of cases that each fit a task."""
    labels = F.transform(F.sort_array(F.collect_list(order_key(label_col))), lambda s: s["label"])
    return events.groupBy(*CASE_KEYS).agg(labels.alias("variant"))


def chunked_variants(chunked: DataFrame, label_col: str = "event") -> DataFrame:
    """Variants of cases cut into chunks by ``with_chunks``."""
    key = order_key(label_col)
    parts = chunked.groupBy(*CASE_KEYS, "chunk").agg(
        F.transform(F.sort_array(F.collect_list(key)), lambda s: s["label"]).alias("part"))
    return parts.groupBy(*CASE_KEYS).agg(
        F.flatten(F.transform(
            F.sort_array(F.collect_list(F.struct("chunk", "part"))), lambda s: s["part"]
        )).alias("variant"))
