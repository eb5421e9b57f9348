"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from flowlens.llm.words import SPACES, let, without, words

#: Each rule rejects a document whose value lies above a cutoff; the cutoffs tried, from lax to strict.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", (1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", (0.45, 0.4, 0.3, 0.25, 0.2, 0.15)),
    "lines": ("n_dup_lines / greatest(n_lines, 1)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
}
#: A stratum is a language; others share the last, so their number is bounded.
LANGUAGES = ("de", "en", "es", "fr", "it", "ja", "nl", "pl", "pt", "ru", "zh")


def repeated_words(found: Column) -> Column:
    """Number of words that lie in a 3-word window found more than once."""

    def count(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )
        return F.when(F.size(w) < 4, F.lit(0)).otherwise(let(windows, covered))

    def covered(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), starts)
        )

    def starts(s: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            before, after = (F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False)) for j in (i - 1, i + 1))
            return F.when(before | after, x["i"])

        return let(F.sort_array(F.array_compact(F.transform(s, again))), total)

    def total(p: Column) -> Column:
        # a window adds its 3 words, or only those before the next window
        steps = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return let(found, count)


def add_signals(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``doc``, beside its word, symbol, line and repetition counts."""
    text = F.coalesce("doc.text", F.lit(""))
    squeezed = without(text, SPACES)
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again"))).alias("w"),
        F.length(squeezed).alias("word_chars"),
        (F.length(text) - F.length(without(text, "#*$%&|<>"))).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("once"))).alias("l"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_capitals"),
    )
    longs = {
        "n_words": "w.n", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_dup_lines": "l.n - l.once",
        "n_repeat_words": "w.again", "n_lines": "l.n", "n_capitals": "n_capitals",
    }
    out = counted.select("doc", *(F.expr(x).cast("long").alias(name) for name, x in longs.items()))
    return out.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def stratum(language: Column) -> Column:
    return F.when(language.isin(*LANGUAGES), language).otherwise("other")


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 9, exact to about 1e-12."""
    z = n.cast("double") + 9
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
    for power, divisor in ((1, 12), (3, -360), (5, 1260), (7, -1680)):
        series += 1 / (divisor * F.pow(z, F.lit(power)))
    for i in range(1, 9):
        series -= F.log(n.cast("double") + i)
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X of n trials at rate ``p``, for k below the mean (1 above it).

    The terms shrink from the k-th down; those left out together weigh less than
    the rounding of a double.
    """
    top = (
        log_factorial(n) - log_factorial(k) - log_factorial(n - k)
        + k * math.log(p) + (n - k) * math.log(1 - p)
    )
    steps = F.least(k, (60 + 12 * F.sqrt(k + 1)).cast("long"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    terms = F.when(steps > 0, F.sequence(F.lit(0).cast("long"), steps - 1)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(terms, start, add)["sum"]
    return F.when(k < n * p, F.exp(top) * total).otherwise(1.0)


def cutoffs_below(value: str, cuts: tuple[float, ...]) -> Column:
    """How many of a rule's cutoffs reject a document."""
    return sum((F.when(F.expr(value) > c, 1).otherwise(0) for c in cuts), F.lit(0))


def certified_cutoffs(
    signals: DataFrame, labels: DataFrame, false_rejection: float = 0.04, risk: float = 0.05, cost: float = 10.0
) -> DataFrame:
    """``(stratum, <rule> ...)``: the certified cutoff of every rule, null where none holds.

    ``labels(doc_id, quality)`` is the labelled holdout; a document labelled twice
    counts as good if any label says so.  A cutoff is certified when the exact
    binomial bound shows that it rejects at most ``false_rejection / number of
    rules`` of the stratum's good documents, with all cutoffs of all rules and
    strata together wrong at most with probability ``risk``.  Of the certified
    ones that with the most bad documents rejected, less ``cost`` times the good
    ones, is taken; the laxest of equals.
    """
    alpha = false_rejection / len(RULES)
    tests = (len(LANGUAGES) + 1) * sum(len(x) for _, x in RULES.values())
    holdout = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") > 0).alias("good")
    )
    levels = F.array(*(
        F.struct(F.lit(rule).alias("rule"), cutoffs_below(value, cuts).alias("level"))
        for rule, (value, cuts) in RULES.items()
    ))
    seen = (
        signals.where("NOT base_failed").withColumn("stratum", stratum(F.col("doc.lang")))
        .withColumn("doc_id", F.col("doc.doc_id")).withColumn("levels", levels).select("doc_id", "stratum", "levels")
        .join(holdout, "doc_id").select("stratum", "good", F.explode("levels").alias("x"))
        .groupBy("stratum", "x.rule", "x.level").agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
        )
    )
    whole = W.partitionBy("stratum", "rule")
    up = whole.orderBy(F.desc("level")).rowsBetween(W.unboundedPreceding, 0)
    counted = seen.select(
        "stratum", "rule", "level", F.sum("good").over(whole).alias("n"),
        F.sum("good").over(up).alias("k"), F.sum("bad").over(up).alias("bad"),
    ).where("level > 0")
    safe = counted.where(binomial_tail(F.col("k"), F.col("n"), alpha) <= risk / tests)
    safe = safe.withColumn("gain", F.col("bad") - cost * F.col("k")).where("gain > 0")
    best = safe.groupBy("stratum", "rule").agg(F.max(F.struct("gain", -F.col("level"))).alias("x"))
    cutoff = {r: F.get(F.array(*map(F.lit, cuts)), -F.col("x.col2") - 1) for r, (_, cuts) in RULES.items()}
    return best.groupBy("stratum").agg(
        *(F.max(F.when(F.col("rule") == r, c)).alias(r) for r, c in cutoff.items())
    )


def judge_quality(signals: DataFrame, labels: DataFrame, **settings: float) -> DataFrame:
    """``signals`` with ``kept``: false if the base rules or a certified cutoff reject the document.

    ``signals`` comes from :func:`add_signals` and is read twice, so store it
    first.  Documents in strata with too few labels for any certificate, and with
    an empty label table all documents, are judged by the base rules alone.  A
    null or empty text has no words and fails them.  Repeated rows are judged
    alike.
    """
    # at most one row for each of the listed languages
    cutoffs = F.broadcast(certified_cutoffs(signals, labels, **settings).select(F.struct("*").alias("cutoff")))
    joined = signals.join(cutoffs, stratum(F.col("doc.lang")) == F.col("cutoff.stratum"), "left")
    above = F.lit(False)
    for rule, (value, _) in RULES.items():
        above = above | F.coalesce(F.expr(value) > F.col(f"cutoff.{rule}"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~above).drop("cutoff")
