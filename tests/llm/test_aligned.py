"""Tokenizer alignment, vector codes and repeated passages against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowlens.llm import queries
from flowlens.llm.alignment import align_tokenizers, byte_values, known_pieces
from flowlens.llm.pieces import tokenizer_file
from flowlens.llm.repeated_passages import remove_repeated_passages
from flowlens.llm.vector_codes import Codebook, codebooks_checksum, compress_vectors

BYTES, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain_groups():
    """Groups of one text as lists of ids, from whole encodings compared byte by byte."""
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    values = byte_values()

    def groups(text):
        if not text:
            return []
        left = [(i, bytes(values[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            byte = re.fullmatch("<0x(..)>", piece)
            right.append((i, bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if b"".join(x for _, x in left) != whole or b"".join(x for _, x in right) != whole:
            return []
        found, own, other, i, j = [], [], [], 0, 0
        x = y = 0
        while i < len(left) or j < len(right):
            if x <= y:
                own.append(left[i][0])
                x += len(left[i][1])
                i += 1
            else:
                other.append(right[j][0])
                y += len(right[j][1])
                j += 1
            if x == y:
                found.append((own, other))
                own, other = [], []
        return found

    return groups


def spelled(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet="abeéÉ C.,!'st\n\t \r\x85\x1c<|endoftext|>12日▁\0", max_size=60))
def test_groups_equal_whole_encodings(plain_groups, text):
    (found, _, n_a, n_b), = known_pieces(BYTES, PIECES).measure([text])
    want = plain_groups(text)
    assert found[:-1] == spelled(want)
    assert (n_a, n_b) == (sum(len(a) for a, _ in want), sum(len(b) for _, b in want))


def test_alignment_measures(spark, plain_groups):
    # made-up texts with special strings, a sign that one tokenizer changes, and copies
    texts = ["the cat  sat\non the mat.", "the cat", "x<|endoftext|>y", "a▁b", None, "", " ", "long text " * 20000, "日本語 é\tb", "ab " * 40]
    rows = [(i, x, 1) for i, x in enumerate(texts)] + [(100 + i, "the cat", 1) for i in range(50)] + [(1, "the cat", 1), (None, "ab", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_a int").repartition(5)
    groups = {x: plain_groups(x) for _, x, _ in rows}
    counts = Counter((a[-1], b[-1]) for _, x, _ in rows for a, b in groups[x])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)

    def measures(doc_id, text):
        links = [(a[-1], b[-1]) for a, b in groups[text]]
        return (
            doc_id, sum(len(a) for a, _ in groups[text]), sum(len(b) for _, b in groups[text]), len(links), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), spelled(groups[text]),
        )

    want = sorted((measures(i, x) for i, x, _ in rows), key=str)
    for hot in (10, 1000):  # with and without texts that are broadcast
        assert sorted(map(tuple, align_tokenizers(docs, BYTES, PIECES, spell_groups=True, hot=hot).collect()), key=str) == want
    digests = {r.doc_id: r.groups_sha256 for r in align_tokenizers(docs, BYTES, PIECES).collect()}
    assert digests[4] == digests[3] == "" and digests[1] == hashlib.sha256(spelled(groups["the cat"]).encode()).hexdigest()
    assert align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


def plain_codes(rows, parts=16, rounds=2):
    """Codes by comparing every part with every entry, in Python integers."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    width = len(kept[0][2]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, _, v in sorted(kept)[:64]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, _, v in kept:
                members[nearest(cut(v, p), book)[1]].append(cut(v, p))
            for i, own in members.items():
                book[i] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, _, v in kept}
    errors = Counter()
    for i, label, _ in kept:
        errors[label] += sum(d for d, _ in found[i])
    return books, {
        i: ("".join(f"{e:02x}" for _, e in found[i]), sum(d for d, _ in found[i]), errors[label]) for i, label, _ in kept
    }


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = np.round(rng.standard_normal((300, 32)), 1).astype("f4")  # rounded, so that distances tie
    vectors[250:] = vectors[7]
    rows = [(i, [None, 1, 2][i % 3], v.tolist()) for i, v in enumerate(vectors)]
    books, want = plain_codes([(i, label or 0, v) for i, label, v in rows])
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1.0]]
    table = rows + [(1000 + i, 1, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(*r, "x") for r in table], "vec_id int, label int, embedding array<float>, code string")
    codes, codebooks = compress_vectors(frame.repartition(4))
    assert codebooks == books
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in codes.collect()} == want
    assert codebooks_checksum([[[1, -2]], [[3, 4]]]) == hashlib.sha256(b"1,-2,3,4").hexdigest()
    few, codebooks = compress_vectors(frame.where("vec_id < 3").union(frame.where("vec_id = 1")))
    assert few.count() == 4 and all(r.error == 0 for r in few.collect()) and len(codebooks[0]) == 4
    none, codebooks = compress_vectors(frame.limit(0))
    assert none.count() == 0 and codebooks == []


def test_nearest_entry_with_ties_and_large_numbers():
    rng = np.random.default_rng(2)
    for size in (3, 40, 1 << 27):
        entries, points = rng.integers(-size, size, (64, 4)), rng.integers(-size, size, (2000, 4))
        distance = ((points[:, None] - entries) ** 2).sum(2)
        entry, least = Codebook(entries).nearest(points)
        assert (entry == distance.argmin(1)).all() and (least == distance.min(1)).all()


def without_repeats(rows, length):
    """Kept words by comparing each window with those of all documents with smaller ids."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for _, x in rows]
    first = {}
    for (i, _), own in zip(rows, words):
        for k in range(len(own) - length + 1) if i is not None else ():
            window = tuple(own[k : k + length])
            first[window] = min(first.get(window, i), i)
    found = []
    for (i, _), own in zip(rows, words):
        gone = set()
        for k in range(len(own) - length + 1) if i is not None else ():
            if first[tuple(own[k : k + length])] < i:
                gone.update(range(k, k + length))
        found.append((i, len(own), len(gone), " ".join(x for k, x in enumerate(own) if k not in gone)))
    return sorted(found, key=str)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(12)
    passages = [[f"w{rng.randrange(10**4)}" for _ in range(rng.choice([12, 13, 14, 60]))] for _ in range(12)]
    rows = [(-5, "é " * 30), (-4, None), (-3, ""), (-2, "a\x0bb\x85 c"), (7, "é " * 12), (None, " ".join(passages[3])), (None, " ".join(passages[3]))]
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [f"v{rng.randrange(10**6)}" for _ in range(9)] for _ in range(8)]
        rows.append((i, rng.choice([" ", "\n"]).join(" ".join(x) for x in parts)))
    rows += [rows[20], (13, " ".join(passages[5])), (999, "long text " * 30000), (1000, "long text " * 20000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, kept string").repartition(3)
    for settings_ in ({}, {"block_bytes": 3000, "bucket_phrases": 500, "shard": 40}):
        found = remove_repeated_passages(docs, **settings_).collect()
        assert sorted(map(tuple, found), key=str) == without_repeats(rows, 13)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_passages(docs.where("text IS NULL")).collect()[0][1:] == (0, 0, "")


def test_jobs_return_digests(spark, sf0001):
    docs = queries.read(spark, sf0001, "documents")
    plain = {r[0]: r for r in without_repeats([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 13)}
    found = queries.passages_removed(spark, sf0001).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {
        i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (_, n, gone, kept) in plain.items()
    }
    vectors = queries.read(spark, sf0001, "embeddings").select("vec_id", "label", "embedding").collect()
    books, want = plain_codes(vectors)
    found = queries.vector_codes(spark, sf0001).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == {i: (*x, codebooks_checksum(books)) for i, x in want.items()}
    assert queries.token_alignment(spark, sf0001).count() == docs.count()
