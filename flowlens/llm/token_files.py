"""Token ids in files: frequency-ranked ids in byte-aligned codes beside separate control bytes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.pieces import ends_in_mark, is_word, letter_table, load_tokenizer, spaced_pieces
from flowlens.session import checkpoint_dir

#: Code lengths of the four ids that one control byte describes, two bits each, lowest first.
CODE_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype("u1") + 1


_LINES = re.compile(r"(?<=\S)(?=\n)").split


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """``(control, data)``: each rank in as few bytes as it needs, little-endian; 2 control bits give their number."""
    ranks = ranks.astype("<u4")
    more = (ranks > 0xFF).astype("u1") + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view("u1").reshape(-1, 4)[np.arange(4) <= more[:, None]]
    fours = np.zeros(-(-len(ranks) // 4) * 4, "u1")
    fours[: len(ranks)] = more
    return (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], "u1")).sum(1, dtype="u1").tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks of :func:`pack`, by table lookup of the control bytes."""
    sizes = CODE_LENGTHS[np.frombuffer(control, "u1")].reshape(-1)[:count]
    ends = np.cumsum(sizes, dtype="i8")
    starts = ends - sizes
    codes = np.frombuffer(data, "u1")
    ranks = np.zeros(count, "<u4") if not count else codes[starts].astype("<u4")
    for i in range(1, 4):
        longer = np.flatnonzero(sizes > i)
        ranks[longer] |= codes[starts[longer] + i].astype("<u4") << np.uint32(8 * i)
    return ranks


@lru_cache(maxsize=2)
def known_ids(path: str) -> Ids:
    """One table for all tasks of a worker."""
    return Ids(path)


class Ids(dict):
    """Token ids of each piece of text seen so far, as little-endian uint32 bytes; the library makes them."""

    def __init__(self, path: str, most: int = 1_200_000):
        self.tokenizer, self.most = load_tokenizer(path), most
        self.model = self.tokenizer.model
        self.letters = letter_table(self.tokenizer) | {ord(" "): "Ġ"}  # how byte-level tokenizers write a space

    def __missing__(self, piece: str) -> bytes:
        line = piece.find("\n", 1)
        if ends_in_mark(piece):
            ids = self[piece[:-1]] + self[piece[-1]]
        elif line > 0 and not piece[line - 1].isspace():  # no token reaches from other characters into white space
            if piece.find("\n", line + 1) < 0:
                return self[piece[:line]] + self[piece[line:]]  # a line's end and the next one's start seldom meet again
            return b"".join(map(self.__getitem__, _LINES(piece)))
        elif piece[0] == "\n" and is_word(piece[1:]):
            ids = self["\n"] + self[piece[1:]]
        elif is_word(piece[piece[0] == " " :]):
            ids = np.array([x.id for x in self.model.tokenize(piece.translate(self.letters))], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, spaced_pieces(text)))


def encode_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, block_tokens: int) -> DataFrame:
    """Blocks of consecutive documents in ``doc_id`` order with their ids, one row a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, start = known_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        held: list[bytes] = []
        names: list[int | None] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            width = "<u2" if known.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
            values = [[part], [start], [names], [[len(x) // 4 for x in held]], [ids.astype(width).tobytes()], [len(ids)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], columns)

        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.int64()]
        columns = ["part", "start", "doc_ids", "lengths", "ids", "n"]
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(known.encode(text.as_py() or "") + end)
                names.append(name)
                size += len(held[-1]) // 4
                if size >= block_tokens:
                    yield block()
                    held, names, start, size = [], [], start + size, 0
        if held:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.mapInArrow(
        run, "part int, start long, doc_ids array<long>, lengths array<long>, ids binary, n long"
    )


def as_numbers(ids: bytes, count: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * count else "<u4")


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, block_tokens: int = 1 << 19
) -> None:
    """Encode every text of ``docs(doc_id, text)`` and write the ids to a new ``folder``.

    ``folder/blocks`` has a row for each block of consecutive documents, in
    ascending ``doc_id`` order (null first) by ``start``: ids are replaced by
    their rank of frequency in all texts and packed by :func:`pack`.  ``start``
    counts all ids before the block.  ``folder/ranks`` gives the id of each rank.
    Parquet is only the container, so that any store Spark reaches can hold the
    files and a lost task leaves none behind.  Each text is followed by ``end_id``; a null text
    is empty.  The ids are kept in ``folder/encoded`` until then, so texts are encoded once.
    """
    spark = docs.sparkSession
    encode_blocks(docs, tokenizer_path, end_id, block_tokens).write.option("compression", "zstd").parquet(
        f"{folder}/encoded"
    )
    encoded = spark.read.parquet(f"{folder}/encoded")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, "i8")
        for batch in batches:
            for ids, n in zip(batch.column(0), batch.column(1)):
                seen = np.bincount(as_numbers(ids.as_py(), n.as_py()), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["id", "times"])

    times = encoded.select("ids", "n").mapInArrow(count, "id long, times long").groupBy("id").agg(
        F.sum("times").alias("times")
    )
    # no more rows than the tokenizer has ids
    order = [r.id for r in times.orderBy(F.desc("times"), "id").collect()]
    spark.createDataFrame(enumerate(order), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")
    ranks = np.zeros(max(order, default=0) + 1, "<u4")
    ranks[order] = np.arange(len(order))

    before, total = {}, 0
    for part in encoded.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():  # a row for each task
        before[part.part] = total
        total += part.n

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, doc_ids, lengths, ids, n = (batch.column(x).slice(i, 1) for x in columns)
                control, data = pack(ranks[as_numbers(ids[0].as_py(), n[0].as_py())])
                start = pa.array([before[part[0].as_py()] + start[0].as_py()])
                packed = [pa.array([control], pa.binary()), pa.array([data], pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [start, n, doc_ids, lengths, *packed], ["start", "n", "doc_ids", "lengths", "control", "data"]
                )

    columns = ["part", "start", "doc_ids", "lengths", "ids", "n"]
    encoded.select(*columns).mapInArrow(
        code, "start long, n long, doc_ids array<long>, lengths array<long>, control binary, data binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/blocks")


def read_token_files(spark, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for each document of the files; ids as little-endian uint32."""
    order = [r.id for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()]
    table = np.array(order, "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = table[unpack(row["control"], row["data"], row["n"])] if row["n"] else table[:0]
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for i in range(0, len(ends), 1000):
                    cut = slice(i, i + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][cut], pa.int64()), pa.array(starts[cut] + row["start"]),
                            pa.array(ends[cut] - starts[cut]),
                            pa.array([ids[a:b].tobytes() for a, b in zip(starts[cut], ends[cut])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    blocks = spark.read.parquet(f"{folder}/blocks").select("start", "n", "doc_ids", "lengths", "control", "data")
    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def new_folder(spark, name: str) -> str:
    """A folder of its own for one run, below the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
