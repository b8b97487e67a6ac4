"""Connected components of an undirected graph held as DataFrames.

Vertices are (g, url) and edges never cross groups ``g``. The algorithm is the
alternating large-star / small-star method (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014): every step is a ``groupBy().min()`` and a
join, it preserves connectivity, and it converges in O(log² n) rounds to a forest
of stars whose centres are the smallest vertex of each component. The minima are
written before the join: a join whose other side is a stored table can be split
where one vertex has very many edges, one with a grouping behind it can't. Each round's
edges are written as a table under the shared checkpoint folder, cutting lineage so
a lost executor recomputes one round, not the whole history.

Convergence is checked exactly: the edge set is final when every non-centre
vertex has one edge and no centre has an edge to a smaller vertex. If that does
not happen within ``max_rounds`` the function raises instead of returning partial
labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.session import discard, keep, materialize, temporary_tables


class ComponentsNotConverged(RuntimeError):
    """Raised when the label propagation did not reach its fixed point."""


def _orient(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as (g, hi, lo) with hi > lo, self-loops and repeats removed."""
    return (
        edges.select("g", F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .filter(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select("g", F.col("hi").alias("n"), F.col("lo").alias("v")).union(
        e.select("g", F.col("lo").alias("n"), F.col("hi").alias("v"))
    )
    mins = materialize(sym.groupBy("g", "n").agg(F.least(F.min("v"), F.col("n")).alias("m")), "components-large-star")
    # every larger neighbour of n is re-linked to the smallest vertex around n
    return (
        e.join(mins.withColumnRenamed("n", "lo"), ["g", "lo"])
        .select("g", F.col("hi"), F.col("m").alias("lo"))
        .filter(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    mins = materialize(e.groupBy("g", "hi").agg(F.min("lo").alias("m")), "components-small-star")
    # n and its smaller neighbours are all linked to the smallest of them
    others = (
        e.join(mins, ["g", "hi"])
        .filter(F.col("lo") != F.col("m"))
        .select("g", F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return others.union(mins.select("g", "hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one edge to a smaller vertex and centres have none (one job)."""
    ends = e.select("g", F.col("hi").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("centre")).union(
        e.select("g", F.col("lo").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("centre"))
    )
    per_vertex = ends.groupBy("g", "v").agg(F.sum("up").alias("up"), F.max("centre").alias("centre"))
    worst = per_vertex.agg(
        F.max("up").alias("max_up"),
        F.max(F.when((F.col("up") > 0) & (F.col("centre") == 1), 1).otherwise(0)).alias("chained"),
    ).first()
    return worst["max_up"] is None or (worst["max_up"] <= 1 and worst["chained"] == 0)


def component_labels(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 64) -> DataFrame:
    """(g, url, component_id) for every vertex that has an edge; component_id is the component's smallest url."""
    e = materialize(_orient(edges, a, b), "components-edges")
    for round_no in range(max_rounds + 1):
        # copies of one original are a star from the start and need no round
        if _is_star_forest(e):
            return e.select("g", F.col("hi").alias("url"), F.col("lo").alias("component_id")).union(
                e.select("g", F.col("lo").alias("url"), F.col("lo").alias("component_id")).distinct()
            )
        if round_no < max_rounds:
            previous = e
            with temporary_tables():
                large = materialize(_large_star(e), "components-linked")
                e = keep(materialize(_small_star(large), f"components-round{round_no}"))
            discard(previous)
    raise ComponentsNotConverged(f"connected components did not converge in {max_rounds} rounds")


def label_vertices(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach component ids to all vertices (g, url); an isolated vertex is its own component."""
    return (
        vertices.join(labels, ["g", "url"], "left")
        .select("g", "url", F.coalesce("component_id", "url").alias("component_id"))
    )
