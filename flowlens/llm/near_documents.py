"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components, spanning_links
from flowlens.llm.token_counts import even_batches

SHINGLE = 5
#: Documents are linked when 100 * common shingles >= SIMILAR * all shingles of both.
SIMILAR = 75
#: A document of similarity 0.75 shares one of 28 bands of 4 registers but for 2 in 100,000.
BANDS, ROWS = 28, 4
#: Register scale: minima are spaced by powers of BASE, at rate RATE, and cut off at LAST.
BASE, RATE, LAST = 1.001, 20.0, 65535
#: Members of a bucket are compared in chunks of about so many documents and so many shingles, if less.
CHUNK, CHUNK_SHINGLES = 512, 1 << 21

_random = np.random.default_rng(20240607)
FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype="u8")
LOWER[65:91] += np.uint64(32)
LOWER += np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, "u8")
    out[0] = 1
    return np.cumprod(out, dtype="u8")


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each UTF-8 text the sorted distinct 64-bit hashes of its 5-word shingles.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.  All texts are hashed together: a word's hash is a difference
    of running sums over its bytes.
    """
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", "u1")
    space = SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    base = int(STEP)
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(LOWER[raw] * powers(base, len(raw)), dtype="u8")])
    word = mix((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(raw))[starts])
    padded = np.concatenate([word, np.zeros(SHINGLE, "u8")])
    limits = np.searchsorted(starts, np.cumsum([1] + [len(x) + 1 for x in texts]))
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if a == b:
            yield np.empty(0, "u8")
            continue
        n = max(1, b - a - SHINGLE + 1)
        own = padded[a : a + n + SHINGLE - 1]
        if b - a < SHINGLE:
            own = np.concatenate([word[a:b], np.zeros(SHINGLE - (b - a), "u8")])
        total = own[:n].copy()
        for i in range(1, SHINGLE):
            total = total * STEP + own[i : i + n]
        yield np.unique(mix(total))


def registers(shingles: np.ndarray) -> bytes:
    """SetSketch registers: for each hash function the minimum over the set, on a scale of powers of BASE."""
    least = np.full(len(FACTORS), np.iinfo("u8").max, "u8")
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i : i + 2048, None] * FACTORS).min(0), out=least)
    smallest = -np.log1p(-(least.astype("f8") + 1) / 2**64 * (1 - 1e-12)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LAST).astype("<u2").tobytes()


def sketch(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_id, registers)``; a document without words has no set and no registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_py() or "").encode() for x in batch.column(1)]
            sizes, sets, found = [], [], []
            for part in even_batches(list(map(len, texts)), 1 << 20):
                for x in shingle_sets(texts[part]):
                    sizes.append(len(x))
                    sets.append(hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None)
                    found.append(registers(x) if len(x) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(found, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "registers"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_id binary, registers binary")


def may_be_similar(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Whether similarity 0.75 or more is plausible for pairs of registers and set sizes.

    The likelihood of all similarities is compared given how many registers are
    larger, smaller and equal; a pair is dropped when the best one is e^14 times
    likelier than any of 0.75 or more.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n / (n + m))[:, None]
    grid = np.linspace(0, 1, 101)[None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = chance(u - (1 - u) * grid), chance(1 - u - u * grid)
    score = more * np.log(up) + less * np.log(down)
    score += (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    return score[:, SIMILAR:].max(1) >= score.max(1) - 14


def candidate_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), "<u2") for x in ("r", "s"))
            n, m = (batch.column(x).to_numpy() for x in ("n", "m"))
            near = may_be_similar(a.reshape(len(n), -1), b.reshape(len(n), -1), n, m)
            yield batch.select(["a", "b"]).filter(pa.array(near))


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(x.as_py() or "").encode() for x in batch.column(1)]
        sets = [x.astype("<u8").tobytes() for part in even_batches(list(map(len, texts)), 1 << 20) for x in shingle_sets(texts[part])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_py(), "<u8"), np.frombuffer(y.as_py(), "<u8")
            common = len(np.intersect1d(x, y, assume_unique=True))
            near.append(100 * common >= SIMILAR * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def links_in_bucket(rows: pa.Table) -> pa.Table:
    """Links enough to connect what is linked within one chunk, or between two chunks, of a bucket."""
    ids = rows.column("id").to_pylist()
    sets = [np.frombuffer(x, "<u8") for x in rows.column("shingles").to_pylist()]
    sizes = np.array(list(map(len, sets)))
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    owner, place = owner[shared], column[place[shared]]
    common = np.zeros((len(sets), len(sets)), "f4")
    for low in range(0, int((times > 1).sum()), 8192):
        here = (place >= low) & (place < low + 8192)
        has = np.zeros((len(sets), 8192), "f4")
        has[owner[here], place[here] - low] = 1
        common += has @ has.T
    near = 100 * common >= SIMILAR * (sizes[:, None] + sizes[None] - common)
    pairs = spanning_links((ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(near, 1))))
    return pa.table({"a": pa.array([x for x, _ in pairs], pa.int64()), "b": pa.array([y for _, y in pairs], pa.int64())})


def link_near_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when the sets of their lower-cased 5-word shingles have a
    similarity of 0.75 or more; ``component_id`` is the smallest ``doc_id``
    reachable and ``kept`` marks it.

    1. Equal sets become one class, so copies are never paired.
    2. Classes that agree in a band of SetSketch registers share a bucket.  Each
       is paired with the bucket's smallest; pairs that the registers' joint
       likelihood allows are confirmed on the full sets.
    3. Buckets whose other members are still in different components have all
       their members compared, in chunks by documents and shingles that bound a task's memory.

    A document without words (null or empty text) has ``n_shingles`` 0 and is
    linked with nothing.  Rows that repeat a ``doc_id`` are one document with
    all their texts' links.  A row without
    ``doc_id`` takes part through its equal sets only.  An empty table gives an
    empty result; other columns are ignored.
    """
    sketches = sketch(docs).checkpoint()
    classes = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")
    ).checkpoint()
    band = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))),
    ))
    bands = classes.where("id IS NOT NULL").select(band.alias("band"), "id", "n")
    buckets = bands.groupBy("band").agg(
        F.min("id").alias("first"), F.count("*").alias("size"), F.sum("n").alias("shingles")
    ).where("size > 1")
    shared = bands.drop("n").join(buckets, "band").checkpoint()

    known = classes.select("id", "n", "registers")
    pairs = shared.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(known.toDF("a", "n", "r"), "a").join(known.toDF("b", "m", "s"), "b")
    pairs = pairs.where(f"100 * least(n, m) >= {SIMILAR} * greatest(n, m)").mapInArrow(candidate_filter, "a long, b long")
    pairs = pairs.checkpoint()

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    wanted = shared.select("id").distinct()
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(full_sets, "id long, shingles binary")
    sets = sets.checkpoint()
    links = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").mapInArrow(confirmed, "a long, b long")
    links = links.checkpoint()
    components = connected_components(links)

    reached = components.toDF("id", "component")
    members = shared.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id"))
    unsettled = members.where("id <> first").groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low <> high").select("band")
    chunks = F.ceil(F.greatest(F.col("size") / CHUNK, F.col("shingles") / CHUNK_SHINGLES)).cast("int")
    chunk = F.pmod(F.hash("id"), chunks)
    rest = members.join(unsettled, "band").select(
        "band", "id", chunk.alias("i"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("j")
    ).select("band", "id", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    more = rest.join(sets, "id").groupBy("band", "i", "j").applyInArrow(links_in_bucket, "a long, b long").checkpoint()
    if not more.isEmpty():
        components = connected_components(links.union(more))

    classes = classes.select("set_id", "id").join(components.toDF("id", "component"), "id", "left")
    classes = classes.select("set_id", F.coalesce("component", "id").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
