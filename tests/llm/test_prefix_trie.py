"""The trie of conversations against one built turn by turn. All chat turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from crawlsift.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, print int"


def by_brute_force(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:depth]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[k] for k in children[path]) or 1
        saved[path] = sum(saved[k] for k in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    ends = lambda path: ",".join(str(c) for c in members[path] if len(rebuilt[c]) == len(path))
    return sorted(
        (m[0], len(path), members[path[:-1]][0] if path else -1, len(m), len(children[path]), leaves[path], saved[path], hashlib.sha256(ends(path).encode()).hexdigest())
        for path, m in members.items()
    )


def found(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.prefix_trie(frame).collect())


@pytest.fixture(scope="module")
def rows():
    """Few different turns, so that many prefixes are shared; one conversation holds a third of the rows."""
    rng = random.Random(8)
    turns = [("user", "a"), ("assistant", "b"), ("user", "é𝒳"), ("system", ""), ("", "user")]
    rows = [(c, t, *rng.choice(turns), "x", 1) for c in rng.sample(range(1000), 300) for t in range(rng.randint(1, 9))]
    rows += [(c, t, *turns[t % 2], "x", 1) for c in (100, 101, 155, 2000, 2001, 2002, 2003) for t in range(6)]
    rows += [(77, t, "user", "long", "x", 1) for t in range(900)] + [(5077, 0, "user", "no base", "x", 1), (12345678901, 0, "u", "v" * 9000, "x", 1)]
    return rows + rows[:40] + [(3, None, None, None, "x", 1), (3, None, "user", "b", "x", 1), (200, 1, "r", "y", "x", 1), (200, 1, "r", "x", "x", 1), (None, 1, "user", "a", "x", 1)]


@pytest.mark.parametrize("partitions, block", [(3, 4096), (40, 10)])
def test_trie(spark, rows, monkeypatch, partitions, block):
    monkeypatch.setattr(trie, "_BLOCK", block)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(spark.createDataFrame(rows, SCHEMA).repartition(5)) == by_brute_force(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equal_fingerprints_of_different_prefixes(spark, monkeypatch):
    swapped = [(2000 + i, t, "user", text, "", 1) for i, texts in enumerate(("abcdefgh", "abcdefhg", "bacdefgh")) for t, text in enumerate(texts)]
    good = trie._MULTIPLIERS
    monkeypatch.setattr(trie, "_MULTIPLIERS", ((1, 1), good[0]))  # under 1, the order of turns plays no part
    frame = spark.createDataFrame(swapped, SCHEMA)
    assert found(frame) == by_brute_force(swapped)
    monkeypatch.setattr(trie, "_MULTIPLIERS", ((1, 1),))
    with pytest.raises(RuntimeError):
        trie.prefix_trie(frame)


def test_no_conversations(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    assert found(spark.createDataFrame([(None, 1, "user", "a", "", 1)], SCHEMA)) == []
