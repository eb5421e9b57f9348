"""Process discovery: transitions, directly-follows graphs, variants and process maps.

A transition pairs an event with the next event of its case in case order.
It counts only when both labels are non-null; a null-labelled event keeps its
place, so no transition crosses it.  Self-loops count, and there are no
artificial start or end nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.timestamps import US_PER_MIN, US_PER_SEC, micros_between
from flowlens.operators.cases import case_spans
from flowlens.operators.quantiles import value_summary
from flowlens.operators.sequence import (
    CASE_KEYS, DEFAULT_OPTIONS, SequenceOptions, by_case, case_sequence, chunked_variants, hot_cases, may_be_hot,
    order_key, small_case_variants, with_chunks,
)
from flowlens.operators.stats import exact_sum, scaled, scaled_mean
from flowlens.session import stored

EDGE_KEYS = ["log_id", "source", "target"]


def transitions(events: DataFrame, label_col: str = "event",
                options: SequenceOptions = DEFAULT_OPTIONS) -> DataFrame:
    """One row per transition with start-to-start and end-to-start times.

    Columns: log_id, case_id, event_seq, next_seq, source, target,
    transition_us (next start - this start), wait_us (next start - this end).
    """
    seq = case_sequence(events, label_col, options=options)
    return seq.where(
        F.col("next_seq").isNotNull() & F.col(label_col).isNotNull() & F.col("next_label").isNotNull()
    ).select(
        *CASE_KEYS, "event_seq", "next_seq",
        F.col(label_col).alias("source"), F.col("next_label").alias("target"),
        micros_between(F.col("start_ts"), F.col("next_start_ts")).alias("transition_us"),
        micros_between(F.col("end_ts"), F.col("next_start_ts")).alias("wait_us"),
    )


def transition_rows(trans: DataFrame) -> DataFrame:
    """Transitions with start-to-start minutes, as reported to users."""
    return trans.select(
        *CASE_KEYS, "event_seq", "next_seq", "source", "target",
        (F.col("transition_us") / F.lit(US_PER_MIN)).alias("transition_min"))


def dfg(trans: DataFrame) -> DataFrame:
    """Directly-follows graph: frequency of each (source, target) per log."""
    return trans.groupBy(*EDGE_KEYS).agg(F.count(F.lit(1)).alias("frequency"))


def path_performance(trans: DataFrame) -> DataFrame:
    """Per edge: frequency and mean start-to-start minutes (nulls skipped)."""
    return trans.groupBy(*EDGE_KEYS).agg(
        F.count(F.lit(1)).alias("frequency"),
        scaled_mean(exact_sum("transition_us"), F.count("transition_us"), US_PER_MIN)
        .alias("mean_transition_min"),
    )


def path_bottlenecks(trans: DataFrame) -> DataFrame:
    """Edges scored by frequency x mean start-to-start minutes (see ``ranked`` for the order)."""
    perf = path_performance(trans)
    return perf.withColumn("score", F.col("frequency") * F.col("mean_transition_min"))


def ranked(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """A scored report in ranking order: highest score first, ties by keys ascending.

    Reports are returned unsorted so that no job pays for a global sort it
    does not need; a caller that shows a ranking applies this last.
    """
    keys = keys or [c for c in ("log_id", "source", "target", "event") if c in scored.columns]
    return scored.orderBy(F.col("score").desc_nulls_last(), *keys)


def waiting_times(trans: DataFrame) -> DataFrame:
    """One row per transition with end-to-start seconds (negative when events overlap)."""
    return trans.select(*CASE_KEYS, "event_seq", "source", "target",
                        (F.col("wait_us") / F.lit(US_PER_SEC)).alias("wait_sec"))


def performance_dfg(trans: DataFrame) -> DataFrame:
    """Per edge: frequency and mean, median, min, max waiting seconds."""
    return value_summary(trans, EDGE_KEYS, "wait_us", [0.5], US_PER_SEC).select(
        *EDGE_KEYS,
        F.col("n_rows").alias("frequency"),
        scaled_mean(F.col("total"), F.col("n_values"), US_PER_SEC).alias("mean_wait_sec"),
        F.col("q")[0].alias("median_wait_sec"),
        (F.col("least") / F.lit(US_PER_SEC)).alias("min_wait_sec"),
        (F.col("most") / F.lit(US_PER_SEC)).alias("max_wait_sec"),
    )


def weighted_bottlenecks(perf_dfg: DataFrame, weight_wait: float = 0.6,
                         weight_frequency: float = 0.4) -> DataFrame:
    """Edges scored by ``weight_wait x mean wait seconds + weight_frequency x frequency``.

    The score is a sum of seconds and counts, as the weights define it.
    """
    score = F.lit(weight_wait) * F.col("mean_wait_sec") + F.lit(weight_frequency) * F.col("frequency")
    return perf_dfg.select(*EDGE_KEYS, "frequency", "mean_wait_sec", score.alias("score"))


def approx_edge_wait_quantiles(trans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per edge: exact frequency and approximate median and p90 of waiting seconds.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a huge edge never has to hold its values in memory.
    """
    wait_sec = F.col("wait_us") / F.lit(US_PER_SEC)
    q = F.percentile_approx(wait_sec, [0.5, 0.9], accuracy)
    return trans.groupBy(*EDGE_KEYS).agg(
        F.count(F.lit(1)).alias("frequency"), q.alias("q")
    ).select(*EDGE_KEYS, "frequency", F.col("q")[0].alias("median_wait_sec"),
             F.col("q")[1].alias("p90_wait_sec"))


def edges_min_frequency(graph: DataFrame, min_freq: int | None = 10) -> DataFrame:
    """Edges with ``frequency >= min_freq`` (no filter when unset)."""
    if min_freq is None:
        return graph
    return graph.where(F.col("frequency") >= min_freq)


def edges_allow_list(graph: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Edges whose exact (source, target) appears in ``pairs``.

    ``pairs`` is an analyst's allow-list (a small, fixed-size table), so it is
    broadcast; repeated pairs do not repeat edges because the join is a semi join.
    """
    if pairs is None:
        return graph
    return graph.join(F.broadcast(pairs.select("source", "target").distinct()),
                      ["source", "target"], "left_semi").select(*graph.columns)


def dfg_nodes(graph: DataFrame) -> DataFrame:
    """Distinct endpoints of the given edges, per log."""
    return graph.select("log_id", F.explode(F.array("source", "target")).alias("label")).distinct()


def top_variants(variants: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` variants with most cases per log; ties by variant ascending.

    The per-log ranking is a ``row_number() <= k`` filter, which Spark executes
    with a partial top-k before the shuffle, so a log with millions of
    variants never sends them all to one task.
    """
    counts = variants.groupBy("log_id", "variant").agg(F.count(F.lit(1)).alias("n_cases"))
    w = Window.partitionBy("log_id").orderBy(F.col("n_cases").desc(), F.col("variant").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "log_id", "rank", "variant", "n_cases")


def top_variant_cases(variants: DataFrame, top: DataFrame) -> DataFrame:
    """Cases whose variant equals one of their log's top variants, with its rank."""
    return variants.join(top.select("log_id", "variant", "rank"), ["log_id", "variant"], "inner") \
        .select("log_id", "case_id", "rank")


#: So many first labels decide the order of most variants.
HEAD = 1000


def ranked_variants(
    events: DataFrame, k: int = 3, label_col: str = "event", options: SequenceOptions = DEFAULT_OPTIONS
) -> tuple[DataFrame, DataFrame]:
    """The top ``k`` variants of each log as in ``top_variants``, and their cases as in ``top_variant_cases``.

    A catch-all case can be too long for one array.  Cases above ``chunk_rows``
    are therefore told apart by fingerprints: sums over hashes of each label with its position,
    which merge from any parts of a case.  Only their first labels
    compete for a rank; of those that may reach one, a single case is built as an array.
    """
    events = events.select(*CASE_KEYS, "event_seq", label_col, "start_ts")
    if may_be_hot(options):  # telling long cases apart reads the events several times
        events = stored(events, "variant-events")
    hot = hot_cases(events, options)
    if hot is None:
        variants = small_case_variants(events, label_col)
        top = top_variants(variants, k)
        return top, top_variant_cases(variants, top)
    hot_keys = by_case(hot.select(*CASE_KEYS), options)
    long = events.join(hot_keys, CASE_KEYS, "left_semi")
    small = small_case_variants(events.join(hot_keys, CASE_KEYS, "left_anti"), label_col)
    prints = [F.sum(F.xxhash64(F.lit(x), "position", label_col, F.isnull(label_col)).cast("decimal(20,0)")) for x in (1, 2)]
    head = F.collect_list(F.when(F.col("position") <= HEAD, F.struct("position", F.col(label_col).alias("label"))))
    ordered = case_sequence(long.withColumn("end_ts", F.col("start_ts")), label_col, options=options)  # ends have no part in variants
    traced = ordered.groupBy(*CASE_KEYS).agg(
        F.struct(F.count(F.lit(1)), *prints).cast("string").alias("print"),
        F.transform(F.sort_array(head), lambda x: x["label"]).alias("variant")).checkpoint()
    kinds = traced.groupBy("log_id", "print").agg(
        F.count(F.lit(1)).alias("n_cases"), F.min("case_id").alias("case_id"), F.first("variant").alias("variant"))
    kept = top_variants(small, k).select(
        "log_id", F.lit(None).cast("string").alias("print"), "n_cases", F.lit(None).cast("string").alias("case_id"), "variant")
    order = Window.partitionBy("log_id").orderBy(F.col("n_cases").desc(), F.slice("variant", 1, HEAD))
    rivals = kept.unionByName(kinds).withColumn("r", F.rank().over(order)).where(F.col("r") <= k).drop("r").checkpoint()
    chosen = rivals.where("print IS NOT NULL").drop("variant")
    parts = with_chunks(long.join(by_case(chosen.select(*CASE_KEYS), options), CASE_KEYS, "left_semi"), hot, options)
    built = chunked_variants(parts, label_col).join(chosen, CASE_KEYS)
    final = Window.partitionBy("log_id").orderBy(F.col("n_cases").desc(), F.col("variant").asc())
    top = rivals.where("print IS NULL").unionByName(built).withColumn("rank", F.row_number().over(final))
    top = top.where(F.col("rank") <= k).checkpoint()
    cases = top_variant_cases(small, top.where("print IS NULL")).unionByName(
        traced.join(top.select("log_id", "print", "rank"), ["log_id", "print"]).select(*CASE_KEYS, "rank"))
    return top.select("log_id", "rank", "variant", "n_cases"), cases


def process_map(events: DataFrame, label_col: str = "event", top_k: int | None = 3,
                min_freq: int | None = 10, pairs: DataFrame | None = None,
                options: SequenceOptions = DEFAULT_OPTIONS) -> tuple[DataFrame, DataFrame]:
    """Edges and nodes of the process map.

    In order: keep the cases of the top ``top_k`` variants, count transitions
    among them only, keep edges with ``frequency >= min_freq``, keep edges in
    the allow-list ``pairs``, and take the endpoints of what is left as nodes.

    All cases of a variant have the same transitions, so these are counted from
    the few top variants, each times its number of cases.
    """
    if top_k is None:
        graph = dfg(transitions(events, label_col, options))
    else:
        steps = F.size("variant") - 1
        hops = F.zip_with(F.slice("variant", 1, steps), F.slice("variant", 2, steps),
                          lambda a, b: F.struct(a.alias("source"), b.alias("target")))
        top, _ = ranked_variants(events, top_k, label_col, options)
        graph = top.select("log_id", "n_cases", F.explode(hops).alias("hop")).where(
            "hop.source IS NOT NULL AND hop.target IS NOT NULL"
        ).groupBy("log_id", "hop.source", "hop.target").agg(F.sum("n_cases").alias("frequency"))
    edges = edges_allow_list(edges_min_frequency(graph, min_freq), pairs)
    return edges, dfg_nodes(edges)


def conformance(events: DataFrame, model: DataFrame, options: SequenceOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Per case: its transitions, those that ``model(source, target)`` allows, and the first one that it does not.

    The model is an analyst's list of fixed size and is broadcast.  ``fitness`` is
    the allowed share, null for a case without transitions.
    """
    allowed = F.broadcast(model.select(F.col("source").alias("event"), F.col("target").alias("next_label"))
                          .distinct().withColumn("allowed", F.lit(True)))
    hop = F.col("next_seq").isNotNull() & F.col("event").isNotNull() & F.col("next_label").isNotNull()
    seq = case_sequence(events, options=options).join(allowed, ["event", "next_label"], "left")
    counted = seq.groupBy(*CASE_KEYS).agg(
        F.count_if(hop).alias("n_transitions"), F.count("allowed").alias("n_conforming"),
        F.min(F.when(hop & F.col("allowed").isNull(), F.struct("position", "event", "next_label"))).alias("first"))
    return counted.select(
        *CASE_KEYS, "n_transitions", "n_conforming",
        F.when(F.col("n_transitions") > 0, F.col("n_conforming") / F.col("n_transitions")).alias("fitness"),
        F.col("first.event").alias("first_source"), F.col("first.next_label").alias("first_target"))


def start_activity(events: DataFrame, label_col: str = "event") -> DataFrame:
    """Per log, the label that most cases start with (first non-null label in case order).

    The first label of a case is a ``min`` over an order-preserving struct, an
    aggregate with map-side partial results, so a hot case costs no more than
    a small one.
    """
    firsts = events.where(F.col(label_col).isNotNull()).groupBy(*CASE_KEYS).agg(
        F.min(order_key(label_col)).alias("first"))
    counts = firsts.groupBy("log_id", F.col("first.label").alias("start_activity")).agg(
        F.count(F.lit(1)).alias("n_cases"))
    w = Window.partitionBy("log_id").orderBy(F.col("n_cases").desc(), F.col("start_activity").asc())
    return counts.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")


def last_events(events: DataFrame, label_col: str = "event") -> DataFrame:
    """Per case, the label of its last event in case order (may be null)."""
    return events.groupBy(*CASE_KEYS).agg(F.max(order_key(label_col)).alias("last")).select(
        *CASE_KEYS, F.col("last.label").alias("last_event"))


def rework(events: DataFrame, trans: DataFrame) -> DataFrame:
    """Labels that a case repeats: how often, how many directly and how many after other events."""
    keys = [*CASE_KEYS, "event"]
    counts = events.where(F.col("event").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_occurrences"))
    loops = trans.where(F.col("source") == F.col("target")).withColumnRenamed("source", "event") \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("loops"))
    direct = F.coalesce(F.col("loops"), F.lit(0))
    return counts.where("n_occurrences > 1").join(loops, keys, "left").select(
        *keys, "n_occurrences", direct.alias("n_self_loops"), (F.col("n_occurrences") - 1 - direct).alias("n_returns"))


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Every ordered pair of a log's edge labels with its frequency, 0 where there is no such edge."""
    labels = edges.select("log_id", F.explode(F.array("source", "target")).alias("source")).distinct()
    pairs = labels.join(labels.withColumnRenamed("source", "target"), "log_id")
    return pairs.join(edges, EDGE_KEYS, "left").select(
        *EDGE_KEYS, F.coalesce("frequency", F.lit(0)).alias("frequency"))


def longest_cases(events: DataFrame, k: int = 10, options: SequenceOptions = DEFAULT_OPTIONS) -> DataFrame:
    """For the ``k`` longest cases of each log, the minutes worked on and waited after each label.

    Cases rank by span, ties by case id; those without a span do not rank.  Only events of
    the ranked cases are put in order.
    """
    by_span = Window.partitionBy("log_id").orderBy(F.desc("span_min"), "case_id")
    spans = case_spans(events).where(F.col("span_min").isNotNull())
    top = spans.select(*CASE_KEYS, "span_min", F.row_number().over(by_span).alias("rank")).where(F.col("rank") <= k)
    chosen = events.join(top, CASE_KEYS, "left_semi")

    def minutes(col: str):
        return F.coalesce(scaled(exact_sum(col), US_PER_MIN), F.lit(0.0))

    work = chosen.where(F.col("event").isNotNull()).groupBy(*CASE_KEYS, "event").agg(
        F.count(F.lit(1)).alias("n_events"), minutes("duration_us").alias("work_min"))
    waits = transitions(chosen, options=options).groupBy(*CASE_KEYS, F.col("source").alias("event")).agg(
        minutes("wait_us").alias("wait_min"))
    found = work.join(waits, [*CASE_KEYS, "event"], "left").join(top, CASE_KEYS)
    return found.select(
        "log_id", "rank", "case_id", "event", "span_min", "n_events", "work_min",
        F.coalesce("wait_min", F.lit(0.0)).alias("wait_min"))
