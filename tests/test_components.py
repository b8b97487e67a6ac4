import random

from crawlsift.operators.components import component_labels


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _labels(spark, edges):
    df = spark.createDataFrame([("g", a, b) for a, b in edges], "g string, a string, b string")
    return {r.url: r.component_id for r in component_labels(df).collect()}


def test_long_chain_converges(spark):
    nodes = [f"n{i:04d}" for i in range(300)]
    order = nodes[:]
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = _labels(spark, edges)
    assert set(got.values()) == {"n0000"} and len(got) == 300


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"v{i:03d}" for i in range(150)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
    edges = [(a, b) for a, b in edges if a != b]
    assert _labels(spark, edges) == _union_find(edges)


def test_groups_never_mix(spark):
    df = spark.createDataFrame([("x", "a", "b"), ("y", "b", "c")], "g string, a string, b string")
    got = {(r.g, r.url): r.component_id for r in component_labels(df).collect()}
    assert got == {("x", "a"): "a", ("x", "b"): "a", ("y", "b"): "b", ("y", "c"): "b"}
