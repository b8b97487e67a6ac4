"""The source mix against targets worked out one by one, on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import pytest

from crawlsift.llm.mixing import mixed, paired

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, size string, number int"


def targets(sizes, weights=(5, 2, 1), most=3):
    """Hands out what is left by weight until no source gets too much."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, stopped = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in stopped)
        share = rest / (sum(weight[s] for s in names if s not in stopped) or 1)
        out = {s: most * sizes[s] if s in stopped else weight[s] * share for s in names}
        above = {s for s in names if s not in stopped and out[s] > most * sizes[s]}
        if not above:
            return out
        stopped |= above


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    text = lambda: " ".join("w" * rng.randint(1, 3) for _ in range(rng.choice([1, 5, 30, 200])))
    sources = ["hot"] * 300 + [rng.choice(["a", "b", "Z", "é", "", "ｚ", "𝒳", None]) for _ in range(500)] + ["tiny"] * 3
    rows = [(i * 5 % 2003, text(), s, "x", 1) for i, s in enumerate(sources)]
    return rows + [rows[0]] * 20 + [(None, "some words", "a", "x", 1), (5000, None, "a", "x", 1), (5001, "", None, "x", 1), (5002, None, "silent", "x", 1), (5003, "long " * 20000, "b", "x", 1)]


@pytest.mark.parametrize("group_docs", [4096, 7])
def test_mix(spark, rows, group_docs):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [r.asDict() for r in mixed(docs.repartition(6), group_docs=group_docs).collect()]
    sizes, largest = Counter(), Counter()
    for _, text, source, *_ in rows:
        n = len(WORD.findall(text or ""))
        sizes[source] += n
        largest[source] = max(largest[source], n)
    want = targets(sizes)
    assert sorted((str(r["doc_id"]), r["size"], str(r["source"])) for r in found) == sorted((str(i), len(WORD.findall(t or "")), str(s)) for i, t, s, *_ in rows)
    taken, copies = Counter(), defaultdict(set)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        if r["size"]:
            copies[r["source"]].add(r["copies"])
    for source, n in copies.items():
        assert max(n) - min(n) <= 1 and abs(taken[source] - want[source]) <= largest[source]
    again = mixed(docs.repartition(2, "text"), group_docs=group_docs).collect()
    assert sorted(map(str, again)) == sorted(str(type(again[0])(**r)) for r in found)


def test_chance_favours_no_document():
    rng = random.Random(6)
    sizes, chances = [3, 50, 1, 7, 20, 9], [0.2, 0.5, 0.9, 0.3, 0.7, 0.4]
    mean = [0.0] * 6
    for _ in range(4000):
        now = list(chances)
        held = paired(sizes, now, [rng.random() for _ in sizes], [0] * 6)
        assert sum(s * c for s, c in zip(sizes, now)) == pytest.approx(sum(s * c for s, c in zip(sizes, chances)))
        assert all(c in (0, 1) for i, c in enumerate(now) if i != held)
        mean = [m + c / 4000 for m, c in zip(mean, now)]
    assert mean == pytest.approx(chances, abs=0.04)


def test_empty_tables(spark):
    assert mixed(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = mixed(spark.createDataFrame([(1, None, None, "", 1)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in silent] == [(0, 0, 0)]
