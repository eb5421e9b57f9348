"""Near-duplicate vectors: sorted passes over random projections, then exact link counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components, spanning_links

#: Vectors compared at once in one task.
CHUNK = 1024
#: Sign bits of a sort key; the rest of the key is one more projection, which tells close vectors apart.
SIGNS, TAIL = 48, 14
#: So many vectors or fewer are all compared with each other.
FEW = 8 * CHUNK


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, unit)`` in double precision; ``unit`` is null for vectors that link with nothing."""
    v = F.col("embedding").cast("array<double>")
    scale = F.array_max(F.transform(v, F.abs))
    sound = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (scale > 0)
    scaled = F.transform(v, lambda x: x / F.col("scale"))
    length = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.select("vec_id", "embedding", F.when(sound, scale).alias("scale"))
    rows = rows.select("vec_id", F.when(F.col("scale").isNotNull(), scaled).alias("v"))
    rows = rows.select("vec_id", "v", length.alias("length"))
    return rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("v", lambda x: x / F.col("length")).alias("unit")
    )


def projections(units: np.ndarray, number: int) -> np.ndarray:
    return units @ np.random.default_rng(1000 + number).standard_normal((units.shape[1], SIGNS + 1))


def sort_keys(units: np.ndarray, number: int) -> np.ndarray:
    """For each vector the signs of random projections, first sign highest, followed by a fine projection."""
    found = projections(units, number)
    key = np.zeros(len(units), "i8")
    for i in range(SIGNS):
        key = (key << 1) | (found[:, i] > 0)
    tail = np.clip((found[:, -1] + 8) / 16 * (1 << TAIL), 0, (1 << TAIL) - 1).astype("i8")
    return (key << TAIL) | tail


def signs_needed(number: np.ndarray, key: np.ndarray, i: np.ndarray, border: np.ndarray) -> np.ndarray:
    """How many first signs a row must share with row ``i`` to lie surely before ``border``; too many if all are shared."""
    differ = (key[i] ^ key[border]) >> TAIL
    return np.where(number[i] == number[border], SIGNS + 1 - np.frexp(differ.astype("f8"))[1], 0)


def sorted_passes(vectors: DataFrame, least: float, first: int, passes: int, window: int, usual: int) -> DataFrame:
    """Links ``(a, b)`` found in some passes; with a null ``b``, the log chance ``missed`` that a link of ``a`` was not seen.

    All rows that share more signs with a row than the one ``window`` places away
    are compared with it.  The farther a vector's projection is from 0, the likelier
    a link shares its sign.  At the border of a partition, the partition's last row
    takes the place of the one ``window`` places away.  A row
    whose links fill the window counts as one that needs the ``usual`` number of signs.
    """
    grid = np.linspace(0, 8, 4097)
    shares = np.log([0.5 + 0.5 * math.erf(x / math.sqrt(2)) for x in grid])  # a normal variable is below x
    steep = least / math.sqrt(max(1e-12, 1 - least * least))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                units = matrix(same.column(1), same.num_rows)
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(units), int(size) * passes + number, "i8")),
                            pa.array(sort_keys(units, first + number)), same.column(0), same.column(1),
                        ],
                        ["pass", "key", "id", "unit"],
                    )

    def compared(table: pa.Table, start: int, stop: int) -> pa.RecordBatch:
        """Links of all rows, and chances of those from ``start`` to ``stop``."""
        number, key, ids = (table.column(x).to_numpy() for x in ("pass", "key", "id"))
        full = np.zeros((2, len(ids)), bool)  # the row ``window`` places before or after is a link
        found, chances = [], [np.zeros((0, SIGNS + 2))]
        for one in np.unique(number):
            a, b = np.searchsorted(number, [one, one + 1])
            units = matrix(table.column("unit").slice(a, b - a), b - a)
            asked = units[max(start - a, 0) : max(stop - a, 0)]
            if len(asked):  # the chance that a link shares the first 0, 1, ... signs
                size = np.abs(projections(asked, first + int(one) % passes)[:, :SIGNS])
                logs = np.interp(steep * size, grid, shares).cumsum(1)
                chances.append(np.column_stack([np.ones(len(asked)), np.exp(logs), np.zeros(len(asked))]))
            for step in range(1, min(window, b - a - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", units[step:], units[:-step]) >= least) + a
                found += zip(ids[near].tolist(), ids[near + step].tolist())
                if step == window:
                    full[0, near + step] = full[1, near] = True
        links = spanning_links(found)
        i = np.arange(start, stop)
        before = signs_needed(number, key, i, np.maximum(i - window, 0))
        after = signs_needed(number, key, i, np.minimum(i + window, len(ids) - 1))
        before, after = np.where(full[0, i], usual, before), np.where(full[1, i], usual, after)
        seen = np.concatenate(chances)[np.arange(len(i)), np.maximum(before, after)]
        missed = np.log(np.maximum(1 - seen, 1e-30))
        none = len(links)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([x for x, _ in links] + ids[i].tolist(), pa.int64()),
                pa.array([y for _, y in links] + [None] * len(i), pa.int64()),
                pa.array([None] * none + missed.tolist(), pa.float64()),
            ],
            ["a", "b", "missed"],
        )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0  # rows whose window is not complete, after those in it that are done
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            stop = max(done, table.num_rows - window)
            yield compared(table, done, stop)
            cut = max(0, stop - window)
            held, done = table.slice(cut), stop - cut
        if held is not None:
            yield compared(held, done, held.num_rows)

    rows = vectors.select("id", "unit").mapInArrow(keyed, "pass long, key long, id long, unit array<double>")
    ordered = rows.repartitionByRange("pass", "key", "id").sortWithinPartitions("pass", "key", "id")
    return ordered.mapInArrow(windows, "a long, b long, missed double")


def all_pairs(vectors: DataFrame, count: int, least: float) -> DataFrame:
    """Links ``(a, b)`` that connect what links among ``count`` vectors, each compared with all others in blocks."""
    n = max(1, -(-count // CHUNK))
    block, other = F.pmod(F.hash("id"), F.lit(n)), F.col("other")
    rows = vectors.select("id", "unit", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("other"))

    def compare(rows: pa.Table) -> pa.Table:
        units, ids = matrix(rows.column("unit"), rows.num_rows), rows.column("id").to_numpy()
        near, new = units @ units.T >= least, np.ones(len(ids), bool)
        a, b = [], []
        for i in range(len(ids)):
            work = [i] if new[i] else []
            new[i] = False
            while work:
                x = work.pop()
                found = np.flatnonzero(near[x] & new)
                new[found] = False
                work += found.tolist()
                a += [ids[x]] * len(found)
                b += ids[found].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.select(
        F.size("unit").alias("length"), F.least("block", other).alias("i"), F.greatest("block", other).alias("j"), "id", "unit"
    ).groupBy("length", "i", "j").applyInArrow(compare, "a long, b long")


def near_pairs(vectors: DataFrame, least: float, missed: float, window: int, passes: int = 10) -> DataFrame:
    """Links ``(a, b)`` among ``vectors(id, unit)`` that connect what is found.

    ``passes`` passes at a time are made over the vectors of which a link may still
    be missed with a chance above ``missed``, until few are left to compare directly.
    A link is sought until one of its ends is settled.  The window doubles when
    neighbourhoods are so crowded that less than half of the vectors are settled.
    """
    rest, first, links = vectors.select("id", "unit", F.lit(0.0).alias("so_far")), 0, None
    while (count := rest.count()) > FEW:
        usual = min(SIGNS, math.ceil(math.log2(max(1, count / window))) + 1)
        found = sorted_passes(rest, least, first, passes, window, usual).checkpoint()
        pairs = found.where("b IS NOT NULL").select("a", "b")
        links = pairs if links is None else links.union(pairs)
        chances = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("missed").alias("more"))
        rest = rest.join(chances, "id").select("id", "unit", (F.col("so_far") + F.col("more")).alias("so_far"))
        rest = rest.where(F.col("so_far") > math.log(missed)).checkpoint()
        first += passes
        window *= 1 if 2 * rest.count() < count else 2
    pairs = all_pairs(rest, count, least)
    return pairs if links is None else links.union(pairs)


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``(id, links)``: how many vectors, copies counted, each of ``members(id, component, copies, unit)`` links with.

    Two vectors within half the allowed angle of their component's centre are
    linked whatever their directions, so such a core is counted without
    comparing; only the others are compared with all members, in blocks.
    """
    sums = members.select("component", F.posexplode("unit")).groupBy("component", "pos").agg(F.sum("col").alias("s"))
    centres = sums.groupBy("component").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s"))), lambda x: x["s"]).alias("centre"),
        F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("length"),
    )
    dot = F.aggregate(F.zip_with("unit", "centre", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    half = math.cos(math.acos(least) / 2) + 1e-9
    placed = members.join(centres, "component").withColumn("core", F.coalesce(dot >= half * F.col("length"), F.lit(False)))
    placed = placed.drop("centre", "length").checkpoint()
    totals = placed.groupBy("component").agg(
        F.coalesce(F.sum(F.when(F.col("core"), F.col("copies"))), F.lit(0)).alias("in_core"),
        F.count_if(~F.col("core")).alias("outer"), F.count("*").alias("all"),
    )
    placed = placed.join(totals, "component")
    n_outer, n_all = F.ceil(F.col("outer") / CHUNK).cast("int"), F.ceil(F.col("all") / CHUNK).cast("int")
    spread = placed.where("outer > 0")
    one = spread.where("NOT core").select(
        "component", F.pmod(F.hash("id"), n_outer).alias("i"), F.explode(F.sequence(F.lit(0), n_all - 1)).alias("j"),
        F.lit(True).alias("asks"), "id", "core", "copies", "unit",
    )
    other = spread.select(
        "component", F.explode(F.sequence(F.lit(0), n_outer - 1)).alias("i"), F.pmod(F.hash("id"), n_all).alias("j"),
        F.lit(False).alias("asks"), "id", "core", "copies", "unit",
    )

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy()
        a, b = rows.filter(pa.array(asks)), rows.filter(pa.array(~asks))
        if not a.num_rows or not b.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        near = matrix(a.column("unit"), a.num_rows) @ matrix(b.column("unit"), b.num_rows).T >= least
        ids, others = a.column("id").to_numpy(), b.column("id").to_numpy()
        near &= ids[:, None] != others[None]
        core = b.column("core").to_numpy()
        outward = near @ b.column("copies").to_numpy()
        inward = (near * a.column("copies").to_numpy()[:, None]).sum(0)[core]  # the core's links with the others
        return pa.table({"id": np.concatenate([ids, others[core]]), "links": np.concatenate([outward, inward])})

    compared = one.union(other).groupBy("component", "i", "j").applyInArrow(compare, "id long, links long")
    counted = compared.groupBy("id").agg(F.sum("links").alias("found"))
    return placed.join(counted, "id", "left").select(
        "id", (F.when(F.col("core"), F.col("in_core")).otherwise(F.col("copies")) - 1 + F.coalesce("found", F.lit(0))).alias("links")
    )


def link_near_vectors(vectors: DataFrame, least: float = 0.95, missed: float = 1e-4, window: int = 32) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Each pass sorts all vectors by the concatenated signs of random projections
    and compares each with its ``window`` neighbours; pairs of cosine ``least`` or
    more, in double precision, are links, and those of all passes are united.
    Links within the components so found are then counted exactly.  How crowded each
    vector's neighbourhood is decides how many passes it takes part in: a link is missed
    with a chance of at most ``missed``, however large the table, and up to ``FEW``
    vectors are compared in full.

    Equal vectors are compared once.  A vector that is null, zero, or holds nulls or
    non-finite numbers links with nothing, as do vectors of different lengths
    among each other.  Rows that repeat a ``vec_id`` count as further
    vectors; where they differ, the id is one node with all their links.
    """
    rows = unit_vectors(vectors).checkpoint()
    classes = rows.where("unit IS NOT NULL AND vec_id IS NOT NULL").groupBy("unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    ).checkpoint()
    components = connected_components(near_pairs(classes, least, missed, window))
    members = classes.join(components.toDF("id", "component"), "id")
    links = count_links(members, least).groupBy("id").agg(F.max("links").alias("links"))
    found = classes.join(components.toDF("id", "component"), "id", "left").join(links, "id", "left").select(
        "unit", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.col("copies") - 1).alias("links")
    )
    return rows.join(found, "unit", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
