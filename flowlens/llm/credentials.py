"""Credentials in texts: fixed patterns, and formats learned from labelled examples."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed; "format" spans come from the learned automata.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
#: What may be a credential of another kind: a long run with a digit and a letter.  It may follow a name and ``=``,
#: have parts joined by dots, or stand before ``@`` in a URL; a URL's host and path follow ``/`` and are none.
CANDIDATE = re.compile(
    r"(?<![\w+/.-])(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])"
    r"[A-Za-z0-9](?:[A-Za-z0-9+/_-]|\.(?=[A-Za-z0-9_-])){15,}+={0,2}(?!\w)"
)
SPANS = "array<struct<kind string, start int, end int, value string>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind's place, end, credential)`` of the fixed patterns, sorted."""
    found = [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found)


class Automaton:
    """A deterministic probabilistic automaton over characters, inferred from examples.

    The examples' prefix tree is built first.  Taken from the root outwards, a
    state is merged with an earlier one when the shares of their endings and next
    characters, there and in all states reached together, agree within Hoeffding's
    bound at risk ``alpha``.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        self.ends = [0]
        self.seen = [0]
        self.width = math.sqrt(0.5 * math.log(2 / alpha))
        for word in examples:
            at = 0
            self.seen[0] += 1
            for c in word:
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.taken.append({})
                    self.ends.append(0)
                    self.seen.append(0)
                self.taken[at][c] = self.taken[at].get(c, 0) + 1
                at = self.next[at][c]
                self.seen[at] += 1
            self.ends[at] += 1
        settled, done = [0], {0}
        while True:
            edge = [(s, c, t) for s in settled for c, t in sorted(self.next[s].items()) if t not in done]
            if not edge:
                break
            source, c, state = max(edge, key=lambda x: self.seen[x[2]])
            for other in settled:
                if self.alike(other, state):
                    self.next[source][c] = other
                    self.fold(other, state)
                    break
            else:
                settled.append(state)
                done.add(state)

    def alike(self, a: int, b: int) -> bool:
        work = [(a, b)]
        while work:
            a, b = work.pop()
            n, m = self.seen[a], self.seen[b]
            if not n or not m:
                continue
            bound = self.width * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(c, 0) / n - self.taken[b].get(c, 0) / m) > bound:
                    return False
                if c in self.next[a] and c in self.next[b] and bound < 1:
                    work.append((self.next[a][c], self.next[b][c]))
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the counts of the tree below ``b`` to ``a``."""
        work = [(a, b)]
        while work:
            a, b = work.pop()
            self.ends[a] += self.ends[b]
            self.seen[a] += self.seen[b]
            for c, t in self.next[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + self.taken[b][c]
                if c in self.next[a]:
                    work.append((self.next[a][c], t))
                else:
                    self.next[a][c] = t

    def likelihood(self, word: str) -> float:
        """Mean log2 probability a character.

        A step unseen in the examples counts as one in a million and goes where most examples went.
        """
        at, total = 0, 0.0
        for c in word:
            if c in self.next[at]:
                total += math.log2(self.taken[at][c] / self.seen[at])
            else:
                total -= 20
                c = max(sorted(self.taken[at]), key=self.taken[at].get, default=None)
            at = self.next[at].get(c, at)
        return (total + math.log2(max(self.ends[at], 1e-6) / self.seen[at])) / (len(word) + 1)


class Formats:
    """One automaton for each kind of labelled credential, with its acceptance bound."""

    def __init__(self, labelled: dict[str, list[str]], least: int = 40):
        self.known: list[tuple[Automaton, float]] = []
        for kind in sorted(labelled):
            words = labelled[kind]
            held, fitted = words[::4], [x for i, x in enumerate(words) if i % 4]
            if len(words) >= least:
                automaton = Automaton(fitted)
                scores = sorted(automaton.likelihood(x) for x in held)
                self.known.append((automaton, scores[len(scores) // 20]))  # 19 of 20 held-out ones pass

    def accepts(self, word: str) -> bool:
        return any(automaton.likelihood(word) >= bound for automaton, bound in self.known)


def spans(text: str, formats: Formats | None) -> list[dict]:
    """All spans of one text, ordered by start and kind; patterns' spans always stay."""
    found = pattern_spans(text)
    if formats is not None and formats.known:
        added, i, covered = [], 0, 0  # both lists ascend, so the patterns' spans are passed once
        for m in CANDIDATE.finditer(text):
            while i < len(found) and found[i][0] < m.end():
                covered = max(covered, found[i][2])
                i += 1
            if covered <= m.start() and formats.accepts(m[0]):
                added.append((m.start(), 3, m.end(), m[0]))
        found = sorted(found + added)
    return [{"kind": KINDS[k], "start": s, "end": e, "value": v} for s, k, e, v in found]


def credential_spans(text: Column, formats: Formats | None = None) -> Column:
    """Array of ``(kind, start, end, value)`` for each text; offsets count code points.  Null has none."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
        )
        return pa.array([spans(x.as_py() or "", formats) for x in texts], kind)

    return find(text)


def learn_formats(docs: DataFrame, examples: int = 1500) -> Formats:
    """Infer formats from the credentials that the fixed patterns label in ``docs(text)``.

    All texts are searched; of the different values found, the ``examples`` of each
    kind with the smallest hashes fit the automata, so what reaches the driver is bounded.
    """
    found = docs.select(F.explode(credential_spans(F.col("text"))).alias("x")).select("x.kind", "x.value").distinct()
    found = found.checkpoint()  # so that the texts are searched once, not once a kind
    labelled = {}
    for kind in KINDS[:3]:
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples)
        labelled[kind] = rows
    rows = labelled["assign"].union(labelled["access"]).union(labelled["hex"]).collect()
    return Formats({k: [r.value for r in rows if r.kind == k] for k in labelled})


def find_credentials(docs: DataFrame, formats: Formats | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``, from its whole text.

    ``spans`` holds the matches of the fixed patterns and those runs that an
    inferred automaton finds as likely as the labelled credentials.  A null or
    empty text has none, and time grows with a text's length.  Repeated rows give repeated results; other columns are
    ignored.  Without ``formats`` they are learned from ``docs``.
    """
    formats = formats or learn_formats(docs)
    return docs.select("doc_id", credential_spans(F.col("text"), formats).alias("spans"))


def mask_credentials(docs: DataFrame, mask: str = "[removed]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``; ``n_chars``, if there, follows."""
    formats = learn_formats(docs)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array(_masked(texts, formats, mask), pa.string())

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def _masked(texts: pa.Array, formats: Formats, mask: str) -> Iterator[str | None]:
    for x in texts:
        text = x.as_py()
        if text:
            out, at = [], 0
            for span in spans(text, formats):
                if span["end"] > at:
                    out += [text[at : max(at, span["start"])], mask] if span["start"] >= at else []
                    at = span["end"]
            text = "".join([*out, text[at:]])
        yield text
