"""Signature search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from spokewise.llm import signature_search as ss

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(x): x.lower() for x in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, k):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs if doc_id is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    for item_id, text in items:
        found = []
        for doc_id, count in counts:
            damp = 12 * (75 + 25 * count.total() * n_docs // n_terms) if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + damp)) for t in words(text) if count[t])
            if score:
                found.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1):
            yield item_id, rank, doc_id, -score


def test_terms():
    text = "A-b É4é_x\x7f東京 \x85 Ünit's"
    assert [x.decode() for x in ss.terms(text.encode())] == words(text)


def test_best_documents(spark, tmp_path):
    chance = random.Random(3)
    vocabulary = [f"w{int(chance.paretovariate(0.7))}" for _ in range(3_000)]
    docs = [(i, " ".join(chance.choices(vocabulary, k=int(chance.paretovariate(0.6)) % 900))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(500, 560)]  # copies, so scores tie
    docs += [(600, None), (601, ""), (602, "..!"), (603, "rare " * 5_000), (None, "rare"), (605, "É rare É"), (605, "É rare É")]
    items = [(1, docs[7][1]), (2, "rare RARE w1"), (3, None), (4, "unheard-of"), (4, "É"), (5, "w1 w2 w3 w1")]
    table = spark.createDataFrame([(*row, "old") for row in docs], "doc_id long, text string, item string").repartition(5)
    ss.build(table, str(tmp_path / "index"))
    found = ss.search(table, str(tmp_path / "index"), spark.createDataFrame(items, "item_id int, text string"), k=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, items, 20))


def test_bounds_are_never_too_low():
    chance = np.random.default_rng(5)
    texts = [" ".join(f"t{int(x)}" for x in chance.pareto(0.8, size)).encode() for size in (1, 5, 60, 900, 3_000)]
    counts = [Counter(ss.terms(text)) for text in texts]
    holding = Counter(term for count in counts for term in count)
    corpus = ss.Corpus(len(texts), sum(c.total() for c in counts))
    query = ss._query(corpus, ["t0 t1 t2 t3 t3 t9"], holding)
    rows = [(np.array([ss.xxhash.xxh64_intdigest(t) for t in c], np.uint64), np.array(list(c.values()))) for c in counts]
    sizes = np.array([c.total() for c in counts])
    numbers, weights = query.items[0]
    names = list(holding)
    for width in (64, 4_096, 1 << 16):
        bound = ss.bounds(query, sizes, width, ss.slices(rows, width).tobytes())[0]
        exact = [corpus.score([(int(w), c[names[n]]) for n, w in zip(numbers, weights) if names[n] in c], int(c.total()))
                 for c in counts]
        assert (bound >= exact).all()
    assert (bound <= np.array(exact) * 2.3 + 1).all()  # wide signatures hardly overestimate


def test_nothing_to_search(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    ss.build(docs, str(tmp_path / "index"))
    assert ss.search(docs, str(tmp_path / "index"), items).collect() == []
    some = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    ss.build(some, str(tmp_path / "second"))
    assert ss.search(some, str(tmp_path / "second"), items.limit(0)).collect() == []
