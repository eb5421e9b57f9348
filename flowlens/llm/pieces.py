"""Texts cut where no token of a public tokenizer can reach across, and tokenizer loading."""

from __future__ import annotations

import os
import re
from functools import lru_cache

#: The characters with Unicode's White_Space property.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
_BARE = re.compile(f"[^{WHITE}]+").findall
#: Two white-space characters in a row, the second a space: there a cut at every space would be wrong.
_RUN = re.compile(f"[{WHITE}] ").search
_SEPARATORS = re.compile("[\x1c-\x1f]").search
_LETTERS = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]").match
#: One word of Latin letters, which every tokenizer here takes as one.
is_word = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+").fullmatch


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file; every worker must find the file at ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def letter_table(tokenizer) -> dict[int, str]:
    """What the tokenizer's normalizer and pre-tokenizer make of each Latin letter, for ``str.translate``."""
    table = {}
    for i in filter(lambda i: is_word(chr(i)), range(256)):
        text = tokenizer.normalizer.normalize_str(chr(i)) if tokenizer.normalizer else chr(i)
        table[i] = "".join(x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))
    return table


def tokenizer_file(name: str) -> str:
    """A file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spaced_pieces(text: str) -> list[str]:
    """``text`` cut before white space that follows another character.

    For tokenizers whose tokens may begin with white space but never hold any
    after another character.  The pieces joined give the text.
    """
    if _RUN(text):
        return _SPACED(text)
    first, *rest = text.split(" ")
    pieces = [" " + x for x in rest]
    return [first, *pieces] if first else pieces


def bare_pieces(text: str) -> list[str]:
    """The parts of ``text`` between white space, for tokenizers that drop white space."""
    return _BARE(text) if _SEPARATORS(text) else text.split()


def ends_in_mark(piece: str) -> bool:
    """Whether the last character is a mark after a letter, which no token joins to that letter."""
    return piece[-1:] in ".,;:!?" and len(piece) > 1 and _LETTERS(piece[-2]) is not None
