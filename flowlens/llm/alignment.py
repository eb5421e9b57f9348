"""Token alignment of two tokenizers over the same texts, with corpus-wide counts of aligned id pairs."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.token_counts import even_batches
from flowlens.llm.token_files import new_folder

#: White space other than space and line feed, and the sign that piece tokenizers write for a space.
_UNUSUAL = re.compile("[^\\S \n]|▁").search
_PIECES = re.compile("[ \n]+[^ \n]*").findall
#: A pair of ids as one number: the first one times this, plus the second.
PAIR = 1 << 20


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}


class Aligner(dict):
    """For each piece of text seen so far ``(groups, pairs, n_a, n_b)``, or None if a tokenizer changes its bytes.

    A piece is white space and the word after it.  No token of either tokenizer
    reaches from a word into the white space behind it, so pieces are aligned
    once and their results joined.
    """

    def __init__(self, byte_path: str, piece_path: str, most: int = 350_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.most = most
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        values = byte_values()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(values.get(c, 63) for c in x) for x in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
            for i, x in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), "i8") for x in (self.a_bytes, self.b_bytes))
        self.a_names = np.array([(f"{i},", f"{i}|") for i in range(len(self.a_bytes))], object)
        self.b_names = np.array([(f"{i},", f"{i};") for i in range(len(self.b_bytes))], object)

    def align(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[tuple | None]:
        """Results for texts with their ids.  Both tokenizers end a token at the end of each text."""
        found: list[tuple | None] = [None] * len(texts)
        same = [
            i for i, text in enumerate(texts)
            if (raw := text.encode()) == b"".join(map(self.b_bytes.__getitem__, b[i]))
            and raw == b"".join(map(self.a_bytes.__getitem__, a[i]))
        ]
        if not same:
            return found
        n_a, n_b = ([len(x[i]) for i in same] for x in (a, b))
        ids_a, ids_b = (np.array([y for i in same for y in x[i]], "i8") for x in (a, b))
        ends_a, ends_b = self.a_sizes[ids_a].cumsum(), self.b_sizes[ids_b].cumsum()
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        groups = np.concatenate([last_a.cumsum() - last_a, last_b.cumsum() - last_b])
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        names = np.concatenate([self.a_names[ids_a, last_a.astype(int)], self.b_names[ids_b, last_b.astype(int)]])
        names = names[np.argsort(2 * groups + side, kind="stable")].tolist()
        pairs = (ids_a[last_a] * PAIR + ids_b[last_b]).tobytes()
        name_ends = np.cumsum(np.add(n_a, n_b)).tolist()
        pair_ends = (8 * last_a.cumsum()[np.cumsum(n_a) - 1]).tolist()
        name = pair = 0
        for k, i in enumerate(same):
            found[i] = ("".join(names[name : name_ends[k]]), pairs[pair : pair_ends[k]], n_a[k], n_b[k])
            name, pair = name_ends[k], pair_ends[k]
        return found

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces; a line feed before each keeps the second tokenizer's own leading space apart."""
        a = [x.ids for x in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        b = [x[2:] for x in self.b.encode(["\n" + x for x in pieces], num_threads=1)]
        self.update(zip(pieces, self.align(pieces, a, b)))

    def whole(self, text: str) -> tuple | None:
        a = self.a.encode(" " + text, add_special_tokens=False).ids
        return self.align([" " + text], [a], [self.b.encode(text)])[0]

    def measure(self, texts: list[str]) -> Iterator[tuple[str, bytes, int, int]]:
        """``(groups, pairs, n_a, n_b)`` of each text; empty for a text that a tokenizer changes."""
        if len(self) > self.most:
            self.clear()
        cut = [None if not x or _UNUSUAL(x) else _PIECES(" " + x) for x in texts]
        new = list(set().union(*filter(None, cut)).difference(self))
        for i in range(0, len(new), 20_000):
            self.learn(new[i : i + 20_000])
        for text, pieces in zip(texts, cut):
            parts = list(map(self.__getitem__, pieces)) if pieces else [None]
            if None in parts:
                yield text and self.whole(text) or ("", b"", 0, 0)
            else:
                groups, pairs, n_a, n_b = zip(*parts)
                yield "".join(groups), b"".join(pairs), sum(n_a), sum(n_b)


@lru_cache(maxsize=1)
def known_pieces(byte_path: str, piece_path: str) -> Aligner:
    """One table for all tasks of a worker."""
    return Aligner(byte_path, piece_path)


def align_tokenizers(
    docs: DataFrame, byte_path: str, piece_path: str, spell_groups: bool = False, hot: int = 100_000,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """How the tokens of two tokenizers line up in every text of ``docs(doc_id, text)``.

    ``byte_path`` is a byte-level ``tokenizers`` file (A), which encodes a space
    and the text; ``piece_path`` a sentencepiece model (B), which adds that space
    itself.  Byte offsets where both end a token cut the ids into groups; the two
    tokens that end a group together are a link.  Returns ``doc_id``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose id pair is the
    commonest in all documents for its B id), ``count_sum`` (how often the links'
    pairs occur in all documents, summed) and ``groups_sha256`` of the groups as
    ``a1,a2|b1;a3|b2,b3``, or with ``spell_groups`` these ``groups`` themselves.

    Documents are shuffled by their full text and each distinct text is
    tokenized once; its pairs count as often as the text occurs.  Two tokens can
    only end together if one's bytes end the other's, so there are no more pairs
    than bytes in both vocabularies: about half a million, whatever the corpus.
    That table goes to all workers.  Measures return to the documents by the
    text's SHA-256; those of texts that occur more than ``hot`` times, of which there are few,
    are broadcast, so their documents stay where they are.

    A null or empty text has no tokens, nor has one whose tokens do not spell it
    out (one with U+2581, which B reads as a space): counts are 0 and the last
    column is empty.  A text with unusual white space is encoded as a whole.  Repeated
    rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    groups_name = "groups" if spell_groups else "groups_sha256"

    def shown(groups: str) -> str:
        return groups[:-1] if spell_groups or not groups else hashlib.sha256(groups[:-1].encode()).hexdigest()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_pieces(byte_path, piece_path)
        for batch in batches:
            for part in even_batches(batch.column(3).to_pylist(), batch_bytes):
                rows = batch.slice(part.start, part.stop - part.start)
                groups, pairs, n_a, n_b = zip(*known.measure(rows.column(2).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0), rows.column(1), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                        pa.array(list(map(shown, groups))), pa.array(pairs, pa.binary()),
                    ],
                    ["key", "times", "n_a", "n_b", "groups", "pairs"],
                )

    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("times"))
    folder = new_folder(spark, "alignment")
    texts.select(key, "times", "text", F.octet_length("text")).mapInArrow(
        measured, "key binary, times long, n_a long, n_b long, groups string, pairs binary"
    ).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = [np.frombuffer(x, "i8") for x in batch.column(1).to_pylist()]
            times = np.repeat(batch.column(0).to_numpy(), list(map(len, pairs)))
            found, place = np.unique(np.concatenate(pairs), return_inverse=True)
            total = np.zeros(len(found), "i8")
            np.add.at(total, place, times)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total)], ["pair", "n"])

    # no more rows than bytes in both vocabularies
    counts = aligned.select("times", "pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")
    ).orderBy("pair").toArrow()
    pair, n = (counts.column(x).to_numpy() for x in ("pair", "n"))
    highest = np.zeros(PAIR, "i8")
    np.maximum.at(highest, pair % PAIR, n)
    table = spark.sparkContext.broadcast((pair, n, n == highest[pair % PAIR]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        for batch in batches:
            scores = []
            for x in batch.column("pairs"):
                place = np.searchsorted(pair, np.frombuffer(x.as_py(), "i8"))
                scores.append((len(place), int(best[place].sum()), int(n[place].sum())))
            arrays = [batch.column(x) for x in ("key", "n_a", "n_b", "groups")]
            arrays += [pa.array(x, pa.int64()) for x in (zip(*scores) if scores else [[]] * 3)]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "n_a", "n_b", "groups", *counts_of_links])

    counts_of_links = ["n_links", "n_best", "count_sum"]

    def measures(texts: DataFrame, name: str) -> DataFrame:
        kinds = "key binary, n_a long, n_b long, groups string, n_links long, n_best long, count_sum long"
        return texts.mapInArrow(scored, kinds).select("key", F.struct("n_a", "n_b", *counts_of_links, "groups").alias(name))

    often = measures(aligned.where(F.col("times") > hot), "often")
    seldom = measures(aligned.where(F.col("times") <= hot), "seldom")
    rows = docs.select("doc_id", F.when(F.col("text") != "", key).alias("key"))
    rows = rows.join(often if spell_groups else F.broadcast(often), "key", "left")
    rows = rows.withColumn("key", F.when(F.col("often").isNull(), F.col("key"))).join(seldom, "key", "left")

    def measure(name: str, source: str | None = None):
        field = F.coalesce(f"often.{source or name}", f"seldom.{source or name}")
        return F.coalesce(field, F.lit("" if source == "groups" else 0)).alias(name)

    return rows.select(
        F.col("doc_id").cast("long").alias("doc_id"), measure("n_a"), measure("n_b"), measure("n_groups", "n_links"),
        *map(measure, counts_of_links), measure(groups_name, "groups"),
    )
