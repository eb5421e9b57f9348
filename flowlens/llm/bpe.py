"""Exact byte-pair encoding by one pass over the prefixes of a word, and decoding."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.pieces import bare_pieces, ends_in_mark, is_word, letter_table, load_tokenizer, spaced_pieces
from flowlens.llm.token_counts import even_batches

#: Added to a word's last character, so that "ends a word" is part of the character.
ENDING = 0x4000
NEVER = 1 << 60


class Encoder(dict):
    """Token ids, as little-endian uint32 bytes, of each piece of text seen so far.

    The last token of a word's encoding follows from its prefix alone: among the
    tokens that end there, it is the one compatible with the last token of the
    prefix before it.  An automaton over the vocabulary finds those tokens, a
    table keeps the last token of every prefix, and the ids are read backwards.
    """

    def __init__(self, path: str, drops_space: bool = True, most: int = 500_000):
        import ahocorasick

        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        self.most, self.tokenizer = most, load_tokenizer(path)
        self.cut = bare_pieces if drops_space else spaced_pieces
        self.suffix = stated["model"].get("end_of_word_suffix") or ""
        self.special = {x["content"]: x["id"] for x in stated["added_tokens"]}
        self.split_special = re.compile("(%s)" % "|".join(map(re.escape, self.special)) if self.special else "(?!)")
        vocab = stated["model"]["vocab"]
        names = {i: x for x, i in vocab.items()} | {i: x for x, i in self.special.items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.joins = stated["decoder"] is None
        self.letters = letter_table(self.tokenizer)

        self.pairs: dict[tuple[int, int], int] = {}
        self.made, self.left, self.right = {}, {}, {}
        for rank, pair in enumerate(stated["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            token, a, b = vocab[a + b], vocab[a], vocab[b]
            self.pairs[a, b] = rank
            self.made[token], self.left[token], self.right[token] = rank, a, b
        self.fits: dict[tuple[int, int], bool] = {}
        self.tokens = ahocorasick.Automaton()
        reachable = set()
        for text, token in sorted(vocab.items(), key=lambda x: self.made.get(x[1], -1)):
            if token in self.made:
                a, b = self.left[token], self.right[token]
                if a not in reachable or b not in reachable or not self.adjacent(a, b, self.made[token]):
                    continue
            elif text in self.special:
                continue
            reachable.add(token)
            key = self.mark_end(text[: -len(self.suffix)]) if self.suffix and text.endswith(self.suffix) else text
            self.tokens.add_word(key, (token, len(key)))
        self.tokens.make_automaton()

    @staticmethod
    def mark_end(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + ENDING)

    def adjacent(self, a: int, b: int, limit: int = NEVER) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side until merge ``limit``.

        Merges are undone from the latest back; at each step the two parts that
        then met must not have had an earlier merge of their own.
        """
        made = self.made
        while self.pairs.get((a, b), NEVER) >= limit:
            x, y = made.get(a, -1), made.get(b, -1)
            if x > y:
                a, limit = self.right[a], x
            elif y >= 0:  # of equal merges the left one comes first, and the pair lies left of b's
                b, limit = self.left[b], y + 1
            else:
                return True
        return False

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in the tokenizer's own characters."""
        key = self.mark_end(word) if self.suffix else word
        last: list[tuple[int, int] | None] = [None] * len(key)
        fits = self.fits
        for end, found in self.tokens.iter(key):
            if last[end] is None:
                start = end - found[1]
                if start >= 0:
                    before = last[start]
                    if before is None:
                        continue
                    pair = before[0], found[0]
                    if (ok := fits.get(pair)) is None:
                        a, b = pair
                        ok = fits[pair] = self.pairs.get(pair) is None and self.adjacent(a, b)
                    if not ok:
                        continue
                last[end] = found
        ids, end = [], len(key) - 1
        while end >= 0:
            token, size = last[end]
            ids.append(token)
            end -= size
        return ids[::-1]

    def __missing__(self, piece: str) -> bytes:
        if ends_in_mark(piece):
            ids = self[piece[:-1]] + self[piece[-1]]
        elif is_word(piece):  # the common case
            ids = np.array(self.encode_word(piece.translate(self.letters)), "<u4").tobytes()
        else:
            found: list[int] = []
            for part in self.split_special.split(piece):
                if part in self.special:
                    found.append(self.special[part])
                elif part:
                    if self.tokenizer.normalizer:
                        part = self.tokenizer.normalizer.normalize_str(part)
                    for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                        found += self.encode_word(word)
            ids = np.array(found, "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        if len(self.fits) > 4 * self.most:
            self.fits.clear()
        return b"".join(map(self.__getitem__, self.cut(text)))

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.joins:  # without a decoder the library sets tokens side by side
            return b" ".join(map(self.names.__getitem__, numbers)).decode()
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(path: str, drops_space: bool) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(path, drops_space)


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, drops_space: bool = True, batch_bytes: int = 4 << 20
) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds the token ids of the whole text as little-endian unsigned 32-bit
    integers, exactly those of the ``tokenizers`` library without added begin and
    end tokens; ``decoded`` is the text that the library makes of them, special
    tokens included.  A null text counts as empty and gives empty ids and text.
    Texts of any length are encoded whole.  Repeated rows give repeated results;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_path, drops_space)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for part in even_batches(list(map(len, texts)), batch_bytes):
                ids = [known.encode(x) for x in texts[part]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.start, part.stop - part.start),
                        pa.array(ids, pa.binary()),
                        pa.array(map(known.decode, ids), pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
