"""Vector codes: each part of a vector becomes the number of its nearest entry in that part's codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One codebook entry a bit, so that a set of entries is one 64-bit number.
ENTRIES = 64


class Codebook:
    """Finds the nearest of up to 64 integer points, by the coordinates' sorted order.

    For each dimension the entries are sorted by coordinate, with a mask of the
    entries before each place.  Two masks give the entries in any interval, so
    the entries in a box around a point are one AND of the dimensions' masks.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.order, self.sorted = order, np.take_along_axis(entries.T, order, 1)
        bits = np.uint64(1) << order.astype("u8")
        self.before = np.concatenate([np.zeros((len(order), 1), "u8"), np.cumsum(bits, axis=1, dtype="u8")], axis=1)

    def distance(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(entry, squared distance)`` for each row of ``points``; ties go to the lower entry."""
        radius = np.full(len(points), np.iinfo("i8").max)
        for i, values in enumerate(self.sorted):  # the entry next in each dimension bounds the distance
            place = np.minimum(np.searchsorted(values, points[:, i]), len(values) - 1)
            radius = np.minimum(radius, self.distance(points, self.order[i][place]))
        reach = np.ceil(np.sqrt(radius.astype("f8"))).astype("i8") + 1
        inside = np.full(len(points), np.iinfo("u8").max, "u8")
        for i, values in enumerate(self.sorted):
            low = np.searchsorted(values, points[:, i] - reach, "left")
            high = np.searchsorted(values, points[:, i] + reach, "right")
            inside &= self.before[i][high] ^ self.before[i][low]
        entry, least = np.zeros(len(points), "i8"), np.full(len(points), np.iinfo("i8").max)
        rows = np.arange(len(points))
        while len(rows):  # entries in ascending order, so an equal distance changes nothing
            mask = inside[rows]
            lowest = np.bitwise_count((mask & -mask) - np.uint64(1)).astype("i8")
            distance = self.distance(points[rows], lowest)
            closer = distance < least[rows]
            entry[rows[closer]], least[rows[closer]] = lowest[closer], distance[closer]
            inside[rows] = mask & (mask - np.uint64(1))
            rows = rows[inside[rows] != 0]
        return entry, least


def whole_numbers(vectors: pa.ListArray, rows: int, length: int, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as ``(row, part, place)``, zeros added to fill the last part."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(rows, length) * scale)
    most = 2.0 ** int(30.5 - np.log2(length) / 2)  # squared distances then fit 64 bits
    width = -(-length // parts)
    out = np.zeros((rows, width * parts), "i8")
    out[:, :length] = np.clip(values, -most, most)
    return out.reshape(rows, parts, width)


def compress_vectors(
    vectors: DataFrame, column: str = "embedding", parts: int = 16, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes of ``vectors(vec_id, label, <column>)`` and the codebooks they refer to.

    Components become integers ``floor(scale * x)`` and vectors are cut into
    ``parts`` equal parts.  Each part's codebook starts as that part of the 64
    vectors with the smallest ids.  In each round every part goes to the nearest
    entry of its codebook, and each entry moves to the floor of the mean of its
    parts; an unused entry stays.  Only sums and counts for each entry leave the workers.

    The first result has ``vec_id``, ``code`` (two hex digits for each part),
    ``error`` (squared distances summed over the parts) and ``label_error`` (errors
    summed over vectors with the same label; null is a label too).  The second is
    ``codebooks[part][entry][place]``.

    Dropped are null and empty vectors, those with null or non-finite components,
    and those not as long as the first one kept.  Zeros fill up a last part that is
    too short.  Components are cut off where squared distances would
    leave 64 bits: at 2^27 for 64 dimensions.  Rows that repeat an id each count; ties among the first are
    ordered by the vector, and null ids come last.  An empty table gives no rows and no codebooks.
    """
    spark = vectors.sparkSession
    value = F.col(column)
    usable = F.coalesce(
        (F.size(value) > 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False)
    )
    rows = vectors.where(usable).select("vec_id", "label", value.alias("vector"))
    first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()
    length = len(first.column("vector")[0]) if first.num_rows else 1
    rows = rows.where(F.size("vector") == length)
    if first.num_rows and any(len(x) != length for x in first.column("vector")):
        first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()
    start = whole_numbers(first.column("vector").combine_chunks(), first.num_rows, length, parts, scale)
    books = [Codebook(start[:, i]) for i in range(parts)] if first.num_rows else []

    for _ in range(rounds if books else 0):

        def totals(batches: Iterator[pa.RecordBatch], books: list[Codebook] = books) -> Iterator[pa.RecordBatch]:
            width = books[0].entries.shape[1]
            sums = np.zeros((parts, len(books[0].entries), width + 1), object)  # Python integers: no limit
            for batch in batches:
                numbers = whole_numbers(batch.column(0), batch.num_rows, length, parts, scale)
                for i, book in enumerate(books):
                    entry, _ = book.nearest(numbers[:, i])
                    found = np.zeros(sums.shape[1:], "i8")
                    np.add.at(found, entry, np.column_stack([numbers[:, i], np.ones(len(entry), "i8")]))
                    sums[i] += found
            part, entry, place = np.indices(sums.shape).reshape(3, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(place), pa.array(map(str, sums.ravel()), pa.string())],
                ["part", "entry", "place", "total"],
            )

        sums = rows.select("vector").mapInArrow(totals, "part long, entry long, place long, total string")
        total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        new = np.zeros((parts, len(start), start.shape[2] + 1), object)
        for r in sums.groupBy("part", "entry", "place").agg(total).collect():  # a row for each number in the codebooks
            new[r.part, r.entry, r.place] = int(r.total)
        books = [
            Codebook(np.array([
                [x // n for x in total] if n else old for (*total, n), old in zip(new[i].tolist(), book.entries.tolist())
            ], "i8"))
            for i, book in enumerate(books)
        ]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column("vector"), batch.num_rows, length, parts, scale)
            found = [book.nearest(numbers[:, i]) for i, book in enumerate(books)]
            codes = np.array([x for x, _ in found], "u1").T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), batch.column("label"), pa.array([x.tobytes().hex() for x in codes]),
                    pa.array(sum(x for _, x in found)),
                ],
                ["vec_id", "label", "code", "error"],
            )

    kinds = {x.name: x.dataType.simpleString() for x in rows.schema}
    codes = rows.mapInArrow(coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    codes = codes.checkpoint()
    label = F.struct("label").alias("of")  # equal for two nulls
    errors = codes.groupBy(label).agg(F.sum("error").alias("label_error"))
    result = codes.withColumn("of", label).join(errors, "of").select("vec_id", "code", "error", "label_error")
    return result, [book.entries.tolist() for book in books]


def codebooks_checksum(codebooks: list[list[list[int]]]) -> str:
    """SHA-256 of all numbers by part, entry and place, joined by commas."""
    numbers = ",".join(str(x) for book in codebooks for entry in book for x in entry)
    return hashlib.sha256(numbers.encode()).hexdigest()
