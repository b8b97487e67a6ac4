"""Ranked search against a brute-force ranking of small made-up tables."""

import math
import random
import re

import numpy as np
import pytest

from crawlsift.llm import lexical_search
from crawlsift.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id long"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_brute_force(docs, items, top=10):
    lists = [(doc_id, terms(text)) for doc_id, text, *_ in docs if terms(text)]
    n, total = len(lists), sum(len(t) for _, t in lists)
    wanted = {}
    for item_id, text, *_ in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, asked in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in found for _, found in lists) + 1))) for t in asked}
        scored = []
        for doc_id, found in lists:
            m = 10 + 90 * len(found) * n // total
            score = sum(w * (10**9 * found.count(t) // (1000 * found.count(t) + 8 * m)) for t, w in weight.items())
            if score:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    """Random prose with a group of copies that is a third of all rows, and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéÉß", k=rng.randint(1, 3))) for _ in range(150)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    hot = text(40)
    texts = [text(rng.randint(1, 120)) for _ in range(260)] + [hot] * 150
    texts += [None, "", " .,! ", "A-b_c'D", "a" * 3000, text(9000), "ÀÉ été 12a", texts[0], texts[0]]
    docs = [(i * 7 % 1013, t, i, "x") for i, t in enumerate(texts)] + [(None, hot, 1, "x"), (0, texts[0], 0, "x")]
    items = [(i, text(rng.randint(1, 30)), 5) for i in range(25)] + [(30, hot, 5), (31, None, 5), (32, "", 5), (33, "zzz", 5), (None, "a b", 5), (1, text(5), 5)]
    return docs, items


@pytest.mark.parametrize("block_terms, leaf, cells", [(1 << 15, 32, 1 << 24), (60, 4, 1 << 14)])
def test_best_documents(spark, tables, monkeypatch, block_terms, leaf, cells):
    docs, items = tables
    monkeypatch.setattr(lexical_search, "_LEAF", leaf)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", cells)
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long, score string").repartition(5)
    found = best_documents(frame, spark.createDataFrame(items, ITEMS), block_terms=block_terms)
    assert sorted(map(tuple, found.collect()), key=str) == by_brute_force(docs, items)


def test_the_tree_leaves_documents_out():
    rng = np.random.default_rng(5)
    counts = (rng.random((4000, 60)) < 1 / np.arange(1, 61)).astype(np.int32)
    counts[1234, 40:50] = 9
    tree = lexical_search.DocumentTree(np.arange(4000), np.full(4000, 100), counts)
    seen = []

    class Watched(lexical_search.Best):
        def add(self, score, doc_id):
            seen.extend(doc_id)
            super().add(score, doc_id)

    best = Watched(1)
    tree.search(np.arange(40, 50), np.full(10, 500), best)
    assert best.doc_id.tolist() == [1234] and len(seen) == len(set(seen)) < 2000


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows[:3], schema) for rows, schema in zip(tables, ("doc_id long, text string, a long, b string", ITEMS)))
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
