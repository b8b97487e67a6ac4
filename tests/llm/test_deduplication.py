"""Duplicate operators against brute force on small tables that the tests make up."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from crawlsift.llm import suffixes
from crawlsift.llm.block_repeats import without_repeats
from crawlsift.llm.exact import exact_copies, without_exact_copies
from crawlsift.llm.near import near_copies
from crawlsift.llm.suffixes import without_repeated_bytes

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, row string, key long, chunk long"


def made_up(seed=1, copies=60):
    """Random prose with exact copies, near copies that share one original, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    words = lambda n: rng.choices(vocabulary, k=n)  # noise
    base, passage = words(120), words(45)
    texts = [" ".join(words(rng.randint(1, 200))) for _ in range(40)]
    for i in range(copies):
        copy = list(base)
        for at in rng.sample(range(120), i % 7):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(20) + passage + words(i)) for i in range(8)]
    texts += [texts[0]] * 3 + [texts[1].replace(" ", "\n \t"), texts[2].upper(), None, "", " \n ", "one", "One", "ab " * 300, "x" * 5000]
    return [(i * 3 % 1009, t, "xx", "r", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_copies(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want
    left = without_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_exact_copies_across_partitions_and_odd_ids(spark):
    rows = [(i % 50, "same text") for i in range(400)] + [(None, "same text"), (None, "alone"), (7, "other")]
    out = exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    same = [r for r in out if r["group_size"] > 1]
    assert {(r["keep_id"], r["group_size"]) for r in same} == {(0, 401)} and sum(r["kept"] for r in same) == 1
    assert [r["kept"] for r in out if r["group_size"] == 1] == [True, True]


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("percent", [85, 60])
def test_near_copies(docs, rows, percent):
    sets = {r[0]: shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    want = {(i, len(s), root(i), i == root(i)) for i, s in sets.items()}
    assert {tuple(r) for r in near_copies(docs, percent=percent, bands=40, rows=3 if percent < 85 else 5).collect()} == want


def test_near_copies_without_ids(spark):
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (5, "a b c d e f"), (None, None)]
    out = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in out if r["doc_id"]) == [(2, 2, True), (5, 2, False)]
    assert all(r["kept"] and r["component_id"] is None for r in out if r["doc_id"] is None)


@pytest.mark.parametrize("width", [35, 6])
def test_repeated_passages(docs, rows, width):
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = {}
    for words in texts.values():
        for i in range(len(words) - width + 1):
            seen[tuple(words[i : i + width])] = seen.get(tuple(words[i : i + width]), 0) + 1
    out = {r["doc_id"]: r for r in without_repeats(docs, width=width).collect()}
    for doc_id, words in texts.items():
        gone = {j for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] > 1 for j in range(i, i + width)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (out[doc_id]["n_words"], out[doc_id]["n_removed"], out[doc_id]["kept_text"]) == (len(words), len(gone), kept)


def test_repeated_bytes(docs, rows):
    seen = set()
    out = {r["doc_id"]: r for r in without_repeated_bytes(docs).collect()}
    for doc_id, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        got = out[doc_id]
        assert (got["n_bytes"], got["n_removed"], got["n_spans"], bytes(got["kept"])) == (len(text), sum(gone), len(re.findall(b"\1+", gone)), kept)


def test_suffix_order_is_alphabetical():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 2, (500, 40), dtype=np.uint8)
    text[:300, :30] = 1  # long common prefixes reach the blind tries
    groups = rng.integers(0, 3, 500).astype(np.uint64)
    order = suffixes.deep_shallow_order(groups, text)
    keys = [(groups[i], text[i].tobytes()) for i in order]
    assert keys == sorted(keys)


@pytest.mark.parametrize("operator", [exact_copies, near_copies, without_repeats, without_repeated_bytes])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_patterned_words_and_passages_stay_apart(spark):
    """Words whose letters alternate by a known pattern have equal sums of powers, though no letter agrees."""
    pattern = "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    one, other = pattern[:1024], pattern[:1024].translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, " ".join([one] + [f"w{i}" for i in range(40)])), (2, " ".join([other] + [f"v{i}" for i in range(40)])), (3, one), (4, other)], "doc_id long, text string")
    assert all(r.kept for r in near_copies(docs).collect())
    rows = [(i, " ".join([word] * 34 + [f"end{i}"])) for i, word in enumerate((one, other))]
    assert [r.n_removed for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0, 0]
