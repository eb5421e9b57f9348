"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from flowlens.llm.words import SPACES, words

GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sizes(source, source_size)`` with ``target``, sharing all words by weight.

    Sources take ``weights`` in turn, in code point order with null last.  No
    target exceeds ``most`` times its source; the excess goes to the others by
    weight.  With sources ordered by how soon they fill up, that is one running
    sum.  The table has one row a source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.select(
        "source", "source_size",
        F.get(F.array(*(F.lit(float(x)) for x in weights)), place).alias("weight"),
        (most * F.col("source_size")).cast("double").alias("full"),
    )
    first = W.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = first.rowsBetween(W.unboundedPreceding, -1), first.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    # the first source that its share does not fill sets the rate for itself and all after it
    rows = rows.withColumn("rate", rate).withColumn("open", F.col("rate") * F.col("weight") < F.col("full"))
    rate = F.first(F.when(F.col("open"), F.col("rate")), True).over(first.rowsBetween(W.unboundedPreceding, 0))
    return rows.select(
        "source", "source_size", F.coalesce(rate * F.col("weight"), F.col("full")).alias("target")
    )


def running_start(rows: DataFrame, key: str, size: str, chunks: int = 4096) -> DataFrame:
    """``rows`` with ``start``, the sum of ``size`` over those before it in its key's shuffled order.

    The order is by ``mixed``, a hash.  Rows are summed within slices of the hash range,
    and slices within the key, so a key with a third of all rows is spread out.
    """
    rows = rows.withColumn("slice", F.pmod(F.shiftright("mixed", 40), F.lit(chunks)))
    totals = rows.groupBy(key, "slice").agg(F.sum(size).alias("slice_size"))
    ahead = W.partitionBy(key).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select(
        F.col(key).alias("k"), F.col("slice").alias("s"),
        F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)).alias("before"),
    )
    inner = W.partitionBy(key, "slice").orderBy("mixed", "doc_id", size).rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(size).over(inner), F.lit(0)))
    return (
        rows.join(totals, F.col(key).eqNullSafe(F.col("k")) & (F.col("slice") == F.col("s")))
        .withColumn("start", F.col("start") + F.col("before")).drop("k", "s", "before", "slice")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, slots: int = 1 << 20, seed: int = 42
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs(doc_id, text, source)``.

    The mix has about ``slots`` slots of equally many words.  Slot i belongs to
    the source in whose part of the cumulative weights the point i * golden ratio
    (mod 1) falls, so any stretch of the mix is near the weights.  A source's n-th
    slot takes the n-th block of its documents in shuffled order, from the start
    again after the last, at most ``most`` times.  A source whose target is below 64
    slots gives exactly its target, in the same order, so that none is left out by
    chance.  ``taken`` counts the words the
    mix takes of a document, repeats included.

    Null sources form one source.  Null and empty texts have size 0 and are taken
    0 times, as is everything if no document has a word.  Repeated rows share the
    order by hash and are taken one by one.  Reruns agree.
    """
    sized = docs.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("doc_id", "source", F.lit(seed)).alias("mixed"),
    ).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    everything = W.partitionBy(F.lit(1))
    upto = W.orderBy(F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, 0)
    targets = targets.withColumn("total", F.sum("source_size").over(everything)).select(
        F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())).alias("place"),
        F.col("source").alias("of"), "source_size", "target",
        F.greatest(F.lit(1), F.ceil(F.col("total") / slots)).alias("block"),
        (F.sum("target").over(upto) / F.greatest("total", F.lit(1))).alias("high"),
        "total",
    ).withColumn("low", F.coalesce(F.lag("high").over(W.orderBy("place")), F.lit(0.0))).checkpoint()

    schedule = slot_ranks(docs.sparkSession, targets, slots)
    of_source = F.col("source").eqNullSafe(F.col("of")) & (F.pmod("mixed", F.lit(16)) == F.col("salt"))
    salted = sized.join(spread(targets), of_source)
    placed = running_start(salted, "place", "size").checkpoint()
    # a document's stretch in each round of its source, cut at block borders
    rounds = placed.where("size > 0").select(
        "doc_id", "mixed", "size", "place", "block", "start", "target",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda r: r * F.col("source_size") + F.col("start"))).alias("a"),
    )
    # a schedule by the golden ratio stays within a few slots of the weights, so the rest is never taken
    rounds = rounds.where("a < target + 64 * block")
    few = F.col("target") < 64 * F.col("block")  # too few slots to meet the target by
    whole = F.round("target").cast("long")
    exact = rounds.where(few & (F.col("a") < whole)).select(
        "place", "start", "doc_id", "mixed", "size", (F.least(F.col("a") + F.col("size"), whole) - F.col("a")).alias("words")
    )
    parts = rounds.where(~few).select("*", F.explode(F.expr("sequence(a div block, (a + size - 1) div block)")).alias("n")).select(
        "doc_id", "mixed", "size", "place", "start", "n",
        F.expr("least(a + size, (n + 1) * block) - greatest(a, n * block)").alias("words"),
    )
    by_slot = parts.join(schedule, ["place", "n"]).select(*exact.columns)
    taken = by_slot.union(exact).groupBy("place", "start", "doc_id", "mixed", "size").agg(
        F.sum("words").alias("taken")
    ).withColumnsRenamed({x: f"_{x}" for x in ("place", "start", "doc_id", "mixed", "size")})
    same = (F.col("place") == F.col("_place")) & (F.col("start") == F.col("_start")) & (F.col("size") == F.col("_size"))
    return placed.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def spread(targets: DataFrame, salts: int = 16) -> DataFrame:
    """Each source's row once for each salt, so that the join on a hot source is shared by many tasks."""
    return targets.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def slot_ranks(spark, targets: DataFrame, slots: int) -> DataFrame:
    """``(place, n)``: for each slot of the schedule its source and its rank among that source's slots."""
    cells = 4096  # a source's range is looked up by the cell that a point falls in
    ranges = targets.where("high > low").select(
        "place", "low", "high", F.ceil(F.col("total") / F.col("block")).alias("used"),
        F.explode(F.expr(f"sequence(int(low * {cells}), int(high * {cells}))")).alias("cell"),
    )
    point = F.col("id") * GOLDEN - F.floor(F.col("id") * GOLDEN)
    points = spark.range(slots).withColumn("point", point).withColumn("cell", (F.col("point") * cells).cast("int"))
    slices = points.join(ranges, "cell").where("point >= low AND point < high AND id < used").select(
        "id", "place", F.expr("id div 1024").alias("slice")
    )
    totals = slices.groupBy("place", "slice").agg(F.count("*").alias("c"))
    ahead = W.partitionBy("place").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select("place", "slice", F.coalesce(F.sum("c").over(ahead), F.lit(0)).alias("before"))
    within = F.row_number().over(W.partitionBy("place", "slice").orderBy("id")) - 1
    return slices.withColumn("r", within).join(totals, ["place", "slice"]).select(
        "place", (F.col("r") + F.col("before")).alias("n")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: each as often as it is taken whole, and its first words for the rest.

    Columns are those of ``docs``; ``n_chars``, if there, follows the text.
    Documents without words are left out.  Rows that repeat a ``doc_id`` share the
    mean of what is taken of them.
    """
    taken = mix_sources(docs, **settings).where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.floor(F.sum("taken") / F.count("*")).alias("_taken")
    )
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "_size", F.greatest(F.lit(1), F.size(words(F.col("text"))))
    )
    # one part for each round of the source: the whole text, or the words up to where the mix ends
    parts = joined.withColumn("_part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")) - 1)))
    left = F.col("_taken") - F.col("_part") * F.col("_size")
    pieces = F.split("text", r"(?<=[ \t\n\x0B\f\r])(?=[^ \t\n\x0B\f\r])")
    pieces = F.when(F.btrim(F.get(pieces, F.lit(0)), F.lit(SPACES)) == "", left + 1).otherwise(left), pieces
    begun = F.array_join(F.slice(pieces[1], F.lit(1), pieces[0].cast("int")), "")
    out = parts.withColumn("text", F.when(left >= F.col("_size"), F.col("text")).otherwise(begun))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
