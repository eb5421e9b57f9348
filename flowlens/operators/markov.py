"""First-order Markov chain over directly-follows edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def transition_probabilities(graph: DataFrame) -> DataFrame:
    """Edge frequency divided by the total outgoing frequency of its source, per log."""
    out = Window.partitionBy("log_id", "source")
    return graph.withColumn(
        "probability", F.col("frequency") / F.sum("frequency").over(out))


def top_next(chain: DataFrame, k: int = 3) -> DataFrame:
    """Per (log, source): the ``k`` likeliest targets, ties by target, ranked 1..k."""
    w = Window.partitionBy("log_id", "source").orderBy(F.col("probability").desc(), F.col("target").asc())
    return chain.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def markov_top_next(last: DataFrame, chain: DataFrame, k: int = 3) -> DataFrame:
    """For each case, the ``k`` likeliest next labels after its last event.

    Cases whose last label is null or has no outgoing edge give no rows.
    """
    ranked = top_next(chain, k).select(
        "log_id", F.col("source").alias("last_event"), "rank",
        F.col("target").alias("next_event"), "probability")
    return last.where(F.col("last_event").isNotNull()).join(ranked, ["log_id", "last_event"], "inner") \
        .select("log_id", "case_id", "last_event", F.col("rank").cast("int"), "next_event", "probability")
