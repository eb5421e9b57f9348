"""Token counts of whole texts with a public tokenizer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.pieces import bare_pieces, ends_in_mark, load_tokenizer, spaced_pieces


class Lengths:
    """Number of tokens of each piece seen so far; emptied when it holds ``most`` pieces."""

    def __init__(self, path: str, drops_space: bool, batch_bytes: int, most: int = 600_000):
        self.tokenizer, self.batch_bytes, self.most = load_tokenizer(path), batch_bytes, most
        self.cut = bare_pieces if drops_space else spaced_pieces
        self.known: dict[str, int] = {}

    def encode(self, pieces: list[str]) -> None:
        """Count new pieces with the library, in batches of about ``batch_bytes``."""
        batch, size = [], 0
        for i, piece in enumerate(pieces, 1):
            batch.append(piece)
            size += len(piece)
            if size >= self.batch_bytes or i == len(pieces):
                found = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                self.known.update(zip(batch, map(len, found)))
                batch, size = [], 0

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > self.most:
            self.known.clear()
        cut = [self.cut(x) for x in texts]
        new = set().union(*cut).difference(self.known)
        marked = [x for x in new if ends_in_mark(x)]
        need = new.difference(marked).union(x[:-1] for x in marked).union(x[-1] for x in marked)
        self.encode(list(need.difference(self.known)))
        self.known.update((x, self.known[x[:-1]] + self.known[x[-1]]) for x in marked)
        return [sum(map(self.known.__getitem__, x)) for x in cut]


@lru_cache(maxsize=2)
def known_lengths(path: str, drops_space: bool, batch_bytes: int) -> Lengths:
    """One table for all tasks of a worker."""
    return Lengths(path, drops_space, batch_bytes)


def even_batches(sizes: list[int], most: int) -> Iterator[slice]:
    """Slices of consecutive items of about ``most`` bytes each; a longer item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, drops_space: bool = True,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs(doc_id, text)``.

    Counts equal those of the tokenizer's own encoding of the whole text without
    added begin and end tokens.  Texts are taken in batches of about
    ``batch_bytes`` and cut at white space, which no token spans, so a text of
    any length needs little memory, and a piece that repeats is encoded once.
    Only lengths leave the worker.  ``drops_space`` says that the tokenizer
    ignores white space.  A null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_lengths(tokenizer_path, drops_space, batch_bytes)
        for batch in batches:
            sizes = batch.column(1).to_pylist()
            counts: list[int] = []
            for part in even_batches(sizes, batch_bytes):
                texts = batch.column(2).slice(part.start, part.stop - part.start).to_pylist()
                counts += known.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
