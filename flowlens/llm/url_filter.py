"""URL filtering: a blocked Bloom filter in front of an exact join with the listed URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in a block; every entry sets one bit in each.
LANES = 8
#: Query parameters that only follow a visitor and don't change the page.
TRACKING = r"^(utm_.*|ref|fbclid|gclid)(=.*)?$"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path with the query's lasting parameters in order; no scheme, ``www.``, last slash or fragment."""
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    lasting = F.array_join(F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(TRACKING))), "&")
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""))
    return F.concat(page, F.when(lasting != "", F.concat(F.lit("?"), lasting)).otherwise(""))


def lookups(url: Column, most_labels: int, most_steps: int) -> Column:
    """All entries that may list ``url``: itself, and ``host/path/*`` for suffixes of host and prefixes of path.

    No rule has a host of more than ``most_labels`` labels or a path of more than ``most_steps`` steps.
    """
    labels, steps = F.split(host_of(url), r"\."), F.split(path_of(url), "/")
    hosts = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.when(F.size(steps) < 2, F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(most_steps))), lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/*"))
    ))
    rules = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.when(host_of(url) == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(F.array(canonical_url(url)), rules))
    )


def bits(entry: Column) -> list[Column]:
    """The bit that an entry sets in each word of its block."""
    spread = F.xxhash64(entry, F.lit("bit"))
    places = (F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(LANES))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), x) for x in places]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """``(block, w0 ... w7)``: the filter's used blocks, built by partial aggregation."""
    masks = listed.select(F.pmod(F.xxhash64("entry"), F.lit(blocks)).alias("block"), *(
        x.alias(f"w{i}") for i, x in enumerate(bits(F.col("entry")))
    ))
    return masks.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(LANES)))


def judge_urls(pages: DataFrame, listed: DataFrame, blocks: int = 1 << 16) -> DataFrame:
    """``(page_id, url, host, path, entry, verdict)`` for every row of ``pages(page_id, url)``.

    ``listed(entry, verdict)`` holds canonical URLs and rules ``host/path/*``,
    which cover the host, its subdomains and all paths below.  The longest rule
    that fits decides; where none fits, the listed URL does.  Of an entry listed
    twice the greater verdict holds.  Without any entry the verdict is ``allow``
    and the entry null.

    A filter of ``blocks`` blocks of 64 bytes (4 MB by default, whatever the size
    of the list) is broadcast and drops nearly all lookups that aren't listed; the
    rest meet the list in an exact join, so no false positive remains.  A list too
    long for the filter only makes that join larger.  Of a long url, no more
    parts are looked up than the deepest rule has.  A null url, or one without
    a host, fits nothing.  Repeated rows are judged alike; other columns are ignored.
    """
    listed = listed.where("entry IS NOT NULL").groupBy("entry").agg(F.max("verdict").alias("verdict"))
    host = F.substring_index("entry", "/", 1)
    labels, steps = listed.where(F.col("entry").endswith("/*")).agg(
        F.max(F.size(F.split(host, r"\."))), F.max(F.size(F.split("entry", "/")) - 1)).first()
    rows = pages.select("page_id", "url")
    asked = rows.distinct().select("page_id", "url", F.explode(lookups(F.col("url"), labels or 1, steps or 1)).alias("entry"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("entry"), F.lit(blocks)))
    possible = asked.join(F.broadcast(bloom_blocks(listed, blocks)), "block")
    for i, bit in enumerate(bits(F.col("entry"))):
        possible = possible.where(F.col(f"w{i}").bitwiseAND(bit) != 0)
    found = possible.select("page_id", "url", "entry").join(listed, "entry").groupBy("page_id", "url").agg(
        F.max(F.struct(F.col("entry").endswith("/*").alias("rule"), F.length("entry").alias("n"), "entry", "verdict")).alias("best")
    ).select(F.col("page_id").alias("_page"), F.col("url").alias("_url"), "best")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & F.col("url").eqNullSafe(F.col("_url"))
    return rows.join(found, same, "left").select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("best.entry").alias("entry"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
