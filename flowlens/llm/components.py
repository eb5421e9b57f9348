"""Connected components of a link table, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Each step points every node at its smallest neighbour and on to where those
    pointers end, puts these ends in place of the linked nodes and drops links
    inside one node, so the graph at least halves.  Nothing is gathered on the driver; each step is
    checkpointed, so a lost executor costs one step.  Self-links keep a node in
    the result.  Links with a null end are ignored.
    """
    edges = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("up")).checkpoint()
        moving = True
        while moving:  # follow the pointers to their ends, twice as far each time
            over = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
            up = up.join(over, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved"))
            up = up.checkpoint()
            moving = not up.where("moved").isEmpty()
        up = up.select("node", "up")
        if labels is None:
            labels = up.withColumnRenamed("up", "component")
        else:
            moved = up.withColumnRenamed("node", "component")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("up", "component").alias("component")
            )
        labels = labels.checkpoint()
        a = up.select(F.col("node").alias("a"), F.col("up").alias("x"))
        b = up.select(F.col("node").alias("b"), F.col("up").alias("y"))
        edges = (
            edges.join(a, "a").join(b, "b").where("x <> y")
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
            .distinct().checkpoint()
        )
    return labels


def spanning_links(pairs) -> list[tuple[int, int]]:
    """Those of ``pairs`` that join two sets not yet joined by earlier ones."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := up.get(x, x)) != x:
            up[x] = x = up.get(y, y)
        return x

    kept = []
    for a, b in pairs:
        x, y = top(a), top(b)
        if x != y:
            up[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept
