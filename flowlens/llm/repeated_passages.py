"""Removal of passages that an earlier document holds, found by automata over repeated phrases."""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.near_documents import SPACE, STEP, mix, powers

_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def phrase_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two 64-bit hashes, the text and the place of every run of ``length`` words; places count the words of all texts."""
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", "u1")
    space = SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    base = int(STEP)
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((raw.astype("u8") + np.uint64(1)) * powers(base, len(raw)), dtype="u8")])
    word = mix((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(raw))[starts])
    owner = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), starts, "right")
    n = max(0, len(word) - length + 1)
    one, two = np.zeros(n, "u8"), np.zeros(n, "u8")
    for i in range(length):
        one = one * STEP + word[i : i + n]
        two = (two ^ word[i : i + n]) * np.uint64(0xC2B2AE3D27D4EB4F)
        two ^= two >> np.uint64(31)
    place = np.flatnonzero(owner[:n] == owner[length - 1 :][:n]) if n else np.zeros(0, "i8")
    return mix(one[place]), two[place], owner[place], place


def pack(ascending: np.ndarray) -> bytes:
    """Steps between ascending numbers, in as few bytes each as the largest needs."""
    steps = np.diff(ascending, prepend=0)
    return steps.astype(np.min_scalar_type(steps.max())).tobytes()


def unpack(packed: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, f"<u{len(packed) // count}"), dtype="i8")


def in_order(table: pa.Table) -> tuple[list[int | None], list[str]]:
    """Ids and texts of a block, by id and text, so that places mean the same each time."""
    rows = sorted(
        zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist()),
        key=lambda x: (x[0] is None, x[0] or 0, x[1]),
    )
    return [x for x, _ in rows], [x for _, x in rows]


def word_signs(words: list[str]) -> str:
    """One of 255 characters for each word.

    Automata search their nodes' branches one by one, so few signs make them
    fast; words that share a sign are told apart afterwards.
    """
    signs: dict[str, str] = {}
    for word in words:
        if word not in signs:
            signs[word] = chr(1 + len(signs) % 255)
    return "".join(map(signs.__getitem__, words))


class Phrases:
    """An automaton over the phrases that start at ``places`` of ``words``, each known from a first document."""

    def __init__(self, words: list[str], signs: str, places: list[int], firsts: list[int], length: int):
        import ahocorasick

        self.words, self.signs, self.length = words, signs, length
        alike: dict[str, list[tuple[int, int]]] = {}
        for place, first in zip(places, firsts):
            alike.setdefault(signs[place : place + length], []).append((place, first))
        self.automaton = ahocorasick.Automaton()
        for key, phrases in alike.items():
            self.automaton.add_word(key, phrases)
        self.automaton.make_automaton()

    def ends(self, start: int, stop: int, doc_id: int) -> list[int]:
        """Where phrases end between ``start`` and ``stop`` that were first seen in a document before ``doc_id``."""
        words, length, found = self.words, self.length, []
        for end, phrases in self.automaton.iter(self.signs, start, stop):
            for place, first in phrases:
                if first < doc_id and words[place : place + length] == words[end + 1 - length : end + 1]:
                    found.append(end)
                    break
        return found


def remove_repeated_passages(
    docs: DataFrame, length: int = 13, block_bytes: int = 4 << 20, bucket_phrases: int = 4_000_000, shard: int = 200_000
) -> DataFrame:
    """Remove what each text of ``docs(doc_id, text)`` shares with a document of smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by spaces.  A word goes if it lies in ``length`` consecutive words that
    also stand, unchanged, in a document with a smaller ``doc_id``.  What counts is the input,
    not what earlier documents keep.

    1. Documents are dealt into blocks of about ``block_bytes``.  Each block sends
       the hash of every distinct phrase of ``length`` words, its place in the
       block and the first document that has it.
    2. Hashes meet in buckets of about ``bucket_phrases``, which confirm those
       found in several documents and send them back to their blocks with the
       first document of all.
    3. Each block compiles its repeated phrases into automata of at most ``shard``
       phrases, through which all its texts are streamed.  They find each phrase
       wherever it stands in the block; its words are then compared.

    A phrase takes a row for each block at most, however many copies there are.
    Hash and bucket together tell phrases apart by over 64 bits.  A null text has no words.
    Rows that repeat a ``doc_id`` are not earlier than each other, so they keep what only they share.  A row
    without ``doc_id`` is neither earlier nor later than any: it keeps all its
    words and takes none from others.  A very long text is a block of its own size.  Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // (6 * bucket_phrases) + 1
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // block_bytes + 1)))

    def hashed(table: pa.Table) -> pa.Table:
        ids, texts = in_order(table)
        texts = [x.encode() for x, i in zip(texts, ids) if i is not None]  # rows without id come last
        one, two, owner, place = phrase_hashes(texts, length)
        doc_id = np.array(ids[: len(texts)], "i8")[owner] if len(one) else np.zeros(0, "i8")
        order = np.argsort(one, kind="stable")
        new = np.flatnonzero(np.diff(one[order], prepend=~one[order][:1]))
        first, last = order[new], order[np.append(new[1:], len(order)) - 1] if len(new) else order
        bucket, inside = (two[first] % np.uint64(buckets)).astype("i8"), doc_id[last] > doc_id[first]
        out = []
        by_bucket = np.lexsort([first, inside, bucket])
        first, bucket, inside = first[by_bucket], bucket[by_bucket], inside[by_bucket]
        cuts = np.flatnonzero(np.diff(2 * bucket + inside, prepend=-1))
        for part in np.split(np.arange(len(first)), cuts[1:]) if len(cuts) else []:
            own = first[part]
            out.append((
                int(bucket[part[0]]), table.column("block")[0].as_py(), bool(inside[part[0]]), len(own),
                one[own].tobytes(), pack(place[own]), int(doc_id[0]), pack(doc_id[own] - doc_id[0]),
            ))
        columns = zip(*out) if out else [[]] * 8
        return pa.table([pa.array(x, t) for x, t in zip(columns, sent)], list(sent_names))

    sent = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
    sent_names = ("bucket", "block", "inside", "n", "hashes", "places", "low", "firsts")

    def confirmed(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_numpy()
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), "u8")
        ids = zip(*(table.column(x).to_pylist() for x in ("firsts", "n", "low")))
        firsts = np.concatenate([unpack(packed, n) + low for packed, n, low in ids])
        _, group = np.unique(hashes, return_inverse=True)
        least = np.full(group.max() + 1, np.iinfo("i8").max)
        np.minimum.at(least, group, firsts)
        least = least[group]
        wanted = (least < firsts) | np.repeat(table.column("inside").to_numpy(), sizes)
        out, end = [], 0
        for block, n, places in zip(table.column("block").to_pylist(), sizes.tolist(), table.column("places").to_pylist()):
            start, end = end, end + n
            own = wanted[start:end]
            if own.any():
                out.append((block, unpack(places, n)[own].astype("<u4").tobytes(), least[start:end][own].tobytes()))
        columns = zip(*out) if out else [[]] * 3
        kinds = (pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array(x, t) for x, t in zip(columns, kinds)], ["block", "places", "firsts"])

    def removed(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        own = list(map(_WORDS, texts))
        words = [x for y in own for x in y]
        stops = np.cumsum(list(map(len, own))).tolist()
        change = np.zeros(len(words) + 1, "i8")
        if found.num_rows:
            places, firsts = (
                np.frombuffer(b"".join(found.column(x).to_pylist()), t).tolist() for x, t in (("places", "<u4"), ("firsts", "i8"))
            )
            signs = word_signs(words)
            for i in range(0, len(places), shard):
                phrases = Phrases(words, signs, places[i : i + shard], firsts[i : i + shard], length)
                for doc_id, start, stop in zip(ids, [0, *stops], stops):
                    if doc_id is not None and stop - start >= length:
                        ends = np.array(phrases.ends(start, stop, doc_id), "i8")
                        change[ends + 1 - length] += 1
                        change[ends + 1] -= 1
        stay = change[:-1].cumsum() == 0
        removed = np.concatenate([[0], (~stay).cumsum()])
        kept = [" ".join(compress(x, stay[stop - len(x) : stop])) for x, stop in zip(own, stops)]
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(map(len, own), pa.int64()),
            "n_removed": pa.array(removed[stops] - removed[[0, *stops[:-1]]]), "kept": pa.array(kept, pa.string()),
        })

    sent_columns = "bucket long, block long, inside boolean, n long, hashes binary, places binary, low long, firsts binary"
    found = blocks.groupBy("block").applyInArrow(hashed, sent_columns).groupBy("bucket").applyInArrow(
        confirmed, "block long, places binary, firsts binary"
    )
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        removed, "doc_id long, n_words long, n_removed long, kept string"
    )
