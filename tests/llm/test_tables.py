"""Near duplicates, quality rules, source mixing and URL rules against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.mixing import mix_sources, mixed_documents
from flowlens.llm import near_documents
from flowlens.llm.near_documents import link_near_documents
from flowlens.llm.near_vectors import link_near_vectors
from flowlens.llm.quality_rules import add_signals, binomial_tail, judge_quality
from flowlens.llm.url_filter import canonical_url, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(nodes, links):
    up = {x: x for x in nodes}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {x: top(x) for x in nodes}


def test_components_of_paths_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)
    ]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == smallest_reachable({x for p in links for x in p}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("chunk", [near_documents.CHUNK_SHINGLES, 500])
def test_near_documents_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_documents, "CHUNK_SHINGLES", chunk)  # buckets of more shingles are compared in chunks
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "a b c d e", "a b c d e"]
    for _ in range(12):  # families of edited copies, so that some links only hold through others
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(15):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"v{rng.randrange(10**6)}"
    texts.append("long " * 50000)
    sets = [shingles(x) for x in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, x, b"") for i, x in enumerate(texts)], "doc_id int, text string, registers binary")
    found = link_near_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in want
    }
    assert link_near_documents(docs.limit(0)).count() == 0
    odd = docs.union(docs.limit(4)).union(spark.createDataFrame([(None, "a b c d e", b"")], docs.schema))
    assert link_near_documents(odd).count() == len(texts) + 5


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 24))
    rows = np.concatenate([base, base[:10].repeat(6, 0) + 0.15 * rng.standard_normal((60, 24)), base[:5], 3 * base[:2]])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(rows)), zip(*np.nonzero(near)))
    # vectors that link with nothing
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] + [1.0] * 23, [], [1.0]]
    table = [(i, v, 1) for i, v in enumerate([*rows.tolist(), *odd])]
    vectors = spark.createDataFrame(table, "vec_id int, embedding array<double>, unit int")
    found = {r.vec_id: r for r in link_near_vectors(vectors).collect()}
    assert len(found) == len(table)
    for i, row in found.items():
        known = i < len(rows)
        assert (row.n_links, row.component_id, row.kept) == (
            (near[i].sum(), want[i], want[i] == i) if known else (0, i, True)
        )
    assert link_near_vectors(vectors.limit(0)).count() == 0


def test_near_vectors_in_a_crowded_topic(spark):
    rng = np.random.default_rng(8)

    def around(centres, cosine):  # vectors at this cosine to the given ones
        other = rng.standard_normal(centres.shape)
        other -= (other * centres).sum(1, keepdims=True) * centres
        return cosine * centres + (1 - cosine**2) ** 0.5 * other / np.linalg.norm(other, axis=1)[:, None]

    topic = around(np.repeat(np.eye(1, 64), 12000, 0), 0.8**0.5)  # cosine 0.8 among each other
    rows = np.concatenate([topic, around(topic[:1000], 0.951)])
    ids = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(rows)), "embedding": rows.tolist()}))
    found = {r.vec_id: r.component_id for r in link_near_vectors(ids).where("n_links > 0").collect()}
    assert sum(found.get(12000 + i) == found.get(i, -1) for i in range(1000)) >= 998


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 400, 3000) for k in (0, 1, 5, 20) if k < 0.0125 * n or k == 0]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.0125))
    for r in rows.collect():
        want = sum(comb(r.n, i) * 0.0125**i * 0.9875 ** (r.n - i) for i in range(r.k + 1))
        assert abs(r.p - want) < 1e-9 * want + 1e-15


def signals(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_signals_and_guarantee(spark):
    rng = random.Random(6)
    texts = [None, "", "a a a a", "a b c a b c", "x\ny\nx\n \n \nx|", " a\x0bb\x85 c ", "é #" * 20000]
    texts += ["\n".join(" ".join(rng.choices("abcd", k=rng.randrange(9))) for _ in range(8)) for _ in range(60)]
    docs = spark.createDataFrame([(i, x, None, 1) for i, x in enumerate(texts)], "doc_id int, text string, lang string, n_words int")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc.doc_id: tuple(r[x] for x in names) for r in add_signals(docs).collect()}
    assert found == {i: signals(x) for i, x in enumerate(texts)}

    # made-up labelled documents: good prose, of which 1 in 500 holds symbols, and bad ones full of them
    good = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(60)) + (" $" * 40 if i % 500 == 0 else "") for i in range(4000)]
    bad = [" ".join(f"w{rng.randrange(10**5)}$$" for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, x, "en") for i, x in enumerate(good + bad)], "doc_id int, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 4000)) for i in range(0, 4300)], "doc_id int, quality int")
    measured = add_signals(docs).checkpoint()
    kept = {r.doc.doc_id for r in judge_quality(measured, labels).where("kept").collect()}
    assert not kept & set(range(4000, 4300)) and len(kept) >= 0.99 * 4000
    assert judge_quality(measured, labels.limit(0)).where("kept").count() == 4300
    assert judge_quality(measured.limit(0), labels).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randrange(400), rng.choice(["a", "a", "a", "b", "é", None]), 1) for i in range(400)]
    rows += [(1000, None, "a", 1), (1001, "x y", "tiny", 1), (0, rows[0][1], rows[0][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mix_sources(docs).collect())
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source_size] += r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(k == v for k, v in sizes.items())
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert all(abs(taken[k] - target[k]) <= 4 and target[k] <= 3 * k for k in sizes)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in mixed.collect())
    assert abs(words - sum(taken.values())) <= 2
    assert mix_sources(docs.limit(0)).count() == mix_sources(docs.where("doc_id = 1000")).count() - 1 == 0


def test_mix_takes_small_sources_of_a_large_corpus(spark):
    rows = [(i, "w " * 5000, "large") for i in range(40)] + [(100 + i, "w " * 100, f"small {i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r.doc_id: r.taken for r in mix_sources(docs, slots=256).collect()}
    assert all(found[100 + i] == 300 for i in range(12))


def test_url_rules(spark):
    entries = [("net/*", "block"), ("example.net/en/*", "allow"), ("example.com/de/*", "block"), ("bad.org/x?a=1&b=2", "block"), ("example.net/en/long-page", "block")]
    cases = {
        "http://A.example.NET/fr/1": ("net/*", "block"), "https://www.example.net/en/": ("example.net/en/*", "allow"),
        "http://example.net/en/long-page": ("example.net/en/*", "allow"),
        "http://example.com/de/a/b?q#f": ("example.com/de/*", "block"), "http://example.com/den": (None, "allow"),
        "http://x.net": (None, "allow"), "http://network/": (None, "allow"), "https://bad.org/x?b=2&utm_source=q&a=1#z": ("bad.org/x?a=1&b=2", "block"),
        None: (None, "allow"), "": (None, "allow"), "no scheme.net/": (None, "allow"), "http://b.net/" + "a/" * 300: ("net/*", "block"),
    }
    pages = spark.createDataFrame([(i % 3, u, "c") for i, u in enumerate(cases)], "page_id int, url string, verdict string")
    listed = spark.createDataFrame(entries + entries[:1] + [(None, "block")], "entry string, verdict string")
    filler = spark.range(2000).select(F.concat(F.lit("filler.org/"), "id").alias("entry"), F.lit("block").alias("verdict"))
    for entries, blocks in ((listed, 64), (listed.union(filler), 1)):  # 2,000 entries fill one block: every lookup passes it
        found = judge_urls(pages.union(pages), entries, blocks=blocks).collect()
        assert len(found) == 2 * len(cases) and {r.url: (r.entry, r.verdict) for r in found} == cases
    long = spark.createDataFrame([(1, "http://a.net/" + "b/" * 50000), (2, "http://" + "a." * 50000 + "net/x")], "page_id int, url string")
    assert [r.entry for r in judge_urls(long, listed).collect()] == ["net/*"] * 2
    assert judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    one = spark.createDataFrame([("http://www.A.b/C/?ref=x#y",)], "u string").select(canonical_url(F.col("u"))).first()[0]
    assert one == "a.b/C"
