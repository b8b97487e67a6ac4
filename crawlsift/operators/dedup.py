"""Near-duplicate removal: vertices, links, clusters and the kept copy of each cluster.

A vertex is one (language, url); rows sharing it are one vertex whatever their text.
Two rows link when their languages are equal (null equals null), their urls differ,
both hold a non-empty token, and the Jaccard distance of their sets is below the
threshold. Clusters are the connected components of the vertex graph; an unlinked
vertex is its own cluster. Every step keys on ``g``, an always-non-null encoding of
the language, so null language is an ordinary group and languages never mix.

Work that grows with a hot key is kept off single tasks:
* identical sets collapse before the similarity join and enter the component graph
  as a star around their smallest url (linear, not k² edges);
* the kept row of a cluster is a ``min`` over a struct, an aggregate with a
  map-side partial step, not a window over the whole cluster;
* kept rows and url lists are taken from one summary per url, so a hot url is one row in
  the join with the labels;
* texts are dealt out only where a cluster has several rows: a lone row is its own outcome;
* joins of all rows with one row per vertex or cluster read that side from a stored table,
  which lets adaptive execution split a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.hashing import NUM_FEATURES, with_hashed_features
from crawlsift.functions.text import has_word_text, jaccard_distance, token_set, tokenize
from crawlsift.operators.components import component_labels, label_vertices
from crawlsift.operators.similarity import (SetJoin, candidate_pairs, collapse_sets, exact_keys, leader_pairs,
                                            set_similarity_join, verify_pairs)
from crawlsift.session import keep, materialize, short_id, spread, temporary_tables

DOC_COLUMNS = ["url", "raw_text", "file_path", "processed_at", "language"]
ORDER_FIELDS = ["processed_at", "url", "file_path", "raw_text"]


def group_key(language: Column) -> Column:
    """Non-null, injective encoding of a language value (null -> '')."""
    return F.coalesce(F.concat(F.lit("="), language), F.lit(""))


def group_language(g: Column) -> Column:
    """Inverse of ``group_key``."""
    return F.when(g != F.lit(""), F.expr("substring(g, 2)"))


def token_rows(docs: DataFrame) -> DataFrame:
    """Documents with ``g``, their token set ``elems`` and ``linkable`` (holds a non-empty token)."""
    toks = tokenize(F.col("raw_text"))
    return spread(docs).select(
        *DOC_COLUMNS, group_key(F.col("language")).alias("g"), token_set(toks).alias("elems"),
        has_word_text(F.col("raw_text")).alias("linkable"),
    )


def bucket_rows(docs: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Documents with ``elems`` = sorted non-zero feature buckets of their tokens."""
    rows = spread(docs).select(
        *DOC_COLUMNS, group_key(F.col("language")).alias("g"), tokenize(F.col("raw_text")).alias("tokens"),
        has_word_text(F.col("raw_text")).alias("linkable"),
    )
    return with_hashed_features(rows, "tokens", num_features).select(
        *DOC_COLUMNS, "g", F.sort_array(F.map_keys("features")).alias("elems"), "linkable"
    )


def _listed(urls: DataFrame) -> DataFrame:
    """The short ids of (g, url), stored."""
    return materialize(urls.select(short_id("g", "url").alias("short_id")).distinct(), "listed-urls")


@dataclass
class DuplicateGraph:
    """Prepared rows and the component label of every vertex."""

    rows: DataFrame          # DOC_COLUMNS + g, elems, linkable
    vertex_labels: DataFrame  # g, url, component_id for every vertex

    def clustered(self) -> DataFrame:
        """Every input row with its ``component_id`` (repeats kept). Rows that go by their own url stay where they are."""
        own, rest = self._split(_listed(self.vertex_labels.filter("component_id <> url")))
        return own.withColumn("component_id", F.col("url")).union(rest.join(self.vertex_labels, ["g", "url"]).select(*self.rows.columns, "component_id"))

    def lone_rows(self) -> tuple[DataFrame, DuplicateGraph]:
        """The rows that are alone in their cluster, and the graph of the others (perhaps with a few lone ones)."""
        n_rows = self.rows.groupBy("g", "url").agg(F.count(F.lit(1)).alias("n_rows")).join(self.vertex_labels, ["g", "url"])
        with temporary_tables():
            n_rows = materialize(n_rows, "rows-of-urls")
            shared = materialize(n_rows.groupBy("g", "component_id").agg(F.sum("n_rows").alias("n")).filter("n > 1").drop("n"), "shared-clusters")
            listed = keep(_listed(n_rows.join(shared, ["g", "component_id"], "left_semi")))
        alone, others = self._split(listed)
        return alone, DuplicateGraph(others, self.vertex_labels)

    def _split(self, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows whose url isn't listed, and the others (perhaps with a few more)."""
        rows, is_listed = self.rows.filter("url is not null"), short_id("g", "url") == F.col("short_id")
        return rows.join(listed, is_listed, "left_anti"), rows.join(listed, is_listed, "left_semi")

    def clustered_urls(self) -> DataFrame:
        """Every (g, url) with its ``component_id``, its number of rows ``n_rows`` and its ``first`` row."""
        per_url = self.rows.groupBy("g", "url").agg(F.count(F.lit(1)).alias("n_rows"), F.min(F.struct(*ORDER_FIELDS)).alias("first"))
        return per_url.join(self.vertex_labels, ["g", "url"])


def _link_edges(links: DataFrame, reps: DataFrame) -> DataFrame:
    """Set links as edges between the sets' smallest urls."""
    return (
        links.join(reps.withColumnRenamed("set_id", "set_a").withColumnRenamed("rep_url", "a"), ["g", "set_a"])
        .join(reps.withColumnRenamed("set_id", "set_b").withColumnRenamed("rep_url", "b"), ["g", "set_b"])
        .filter(F.col("a") != F.col("b"))
        .select("g", "a", "b")
    )


def build_graph(rows: DataFrame, threshold: float = 0.1, keys_fn=None, chunk_size: int = 1024) -> DuplicateGraph:
    """Component labels of all vertices of prepared rows, found without enumerating all similar pairs.

    Components only need enough verified links to connect. Round one checks every set
    against the leader (smallest set) of each of its first four keys, which is linear,
    and labels components; round two generates candidates only between sets of
    *different* round-one components (sets of one component are grouped like the sets
    of one url). Every similar pair that joins two round-one components is still a
    candidate, so the components are exact.
    """
    with temporary_tables():
        linkable = rows.filter(F.col("linkable")).select("g", "url", "elems")
        members, sets = collapse_sets(linkable)
        keys = materialize(keys_fn(sets) if keys_fn is not None else exact_keys(sets, threshold), "cluster-keys")
        reps = sets.select("g", "set_id", "rep_url")
        star_edges = (
            members.join(reps, ["g", "set_id"])
            .filter(F.col("url") != F.col("rep_url"))
            .select("g", F.col("rep_url").alias("a"), F.col("url").alias("b"))
        )
        vertices = rows.select("g", "url").distinct()
        first_links = verify_pairs(leader_pairs(keys, threshold, max_rank=4), sets, threshold)
        first_edges = materialize(star_edges.union(_link_edges(first_links, reps)), "cluster-edges-first")
        first_labels = component_labels(first_edges, "a", "b")
        groups = reps.join(first_labels.withColumnRenamed("url", "rep_url"), ["g", "rep_url"], "left").select(
            "g", "set_id", F.coalesce("component_id", "rep_url").alias("owner")
        )
        grouped_keys = materialize(keys.drop("owner").join(groups, ["g", "set_id"]), "cluster-grouped-keys")
        second_links = verify_pairs(candidate_pairs(grouped_keys, threshold, chunk_size), sets, threshold)
        labels = component_labels(first_edges.union(_link_edges(second_links, reps)), "a", "b")
        # stored, so that the join with a url's many rows can be split
        vertex_labels = keep(materialize(label_vertices(vertices, labels), "cluster-labels"))
    return DuplicateGraph(rows=rows, vertex_labels=vertex_labels)


def token_graph(docs: DataFrame, threshold: float = 0.1) -> DuplicateGraph:
    return build_graph(token_rows(docs), threshold)


def cluster_summaries(urls: DataFrame) -> DataFrame:
    """(g, component_id, first, all_urls, n_rows, n_urls) from ``clustered_urls``.

    ``first`` is the cluster's first row by processed_at, url, file_path, raw_text (nulls first);
    url lists are sorted, with repeats.
    """
    return urls.groupBy("g", "component_id").agg(
        F.min("first").alias("first"),
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("url", F.col("n_rows").cast("int"))))).alias("all_urls"),
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_urls"),
    )


def survivors(graph: DuplicateGraph) -> DataFrame:
    """One row per cluster: its kept row, component_id and all member urls."""
    alone, others = graph.lone_rows()
    columns = ["component_id", "url", "raw_text", "file_path", "processed_at", "g", "all_urls"]
    kept = cluster_summaries(others.clustered_urls()).select("g", "component_id", "first.*", "all_urls").select(*columns)
    alone = alone.withColumns({"component_id": F.col("url"), "all_urls": F.array("url")}).select(*columns)
    return alone.union(kept).withColumn("g", group_language(F.col("g"))).withColumnRenamed("g", "language")


def near_duplicate_removal(docs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per language, keep each near-duplicate cluster's earliest document with all its urls."""
    return survivors(token_graph(docs, threshold))


def near_duplicate_removal_hashed(docs: DataFrame, threshold: float = 0.1,
                                  num_features: int = NUM_FEATURES) -> DataFrame:
    """As ``near_duplicate_removal`` but measured on hashed feature-bucket sets."""
    return survivors(build_graph(bucket_rows(docs, num_features), threshold))


def vertex_pairs(sj: SetJoin) -> DataFrame:
    """(g, url_a, url_b, distance): linked vertex pairs with their smallest row-pair distance."""
    ma = sj.members.select("g", F.col("set_id").alias("set_a"), F.col("url").alias("ua"))
    mb = sj.members.select("g", F.col("set_id").alias("set_b"), F.col("url").alias("ub"))
    from_links = (
        sj.links.join(ma, ["g", "set_a"]).join(mb, ["g", "set_b"])
        .filter(F.col("ua") != F.col("ub"))
        .select("g", F.least("ua", "ub").alias("url_a"), F.greatest("ua", "ub").alias("url_b"), "distance")
    )
    copies = sj.members.alias("x").join(sj.members.alias("y"), ["g", "set_id"]).filter(
        F.col("x.url") < F.col("y.url")
    ).select("g", F.col("x.url").alias("url_a"), F.col("y.url").alias("url_b"), F.lit(0.0).alias("distance"))
    return from_links.union(copies).groupBy("g", "url_a", "url_b").agg(F.min("distance").alias("distance"))


def vertex_degrees(sj: SetJoin) -> DataFrame:
    """(g, url, degree, min_distance): each linked vertex's number of neighbours and its nearest one's distance.

    Urls that hold one set only, as copies do, are counted per set, not paired: all of a set's have the
    same neighbours. Only urls that hold several sets, whose neighbours may coincide, are listed one by one.
    """
    n_sets = materialize(sj.members.groupBy("g", "url").agg(F.count(F.lit(1)).alias("n_sets")), "urls-sets")
    members = materialize(sj.members.join(n_sets, ["g", "url"]), "urls-of-sets")
    single, several = members.filter("n_sets = 1").drop("n_sets"), members.filter("n_sets > 1").drop("n_sets")
    a, b = F.col("set_a"), F.col("set_b")
    near = sj.links.select("g", a.alias("set_id"), b.alias("other"), "distance").union(sj.links.select("g", b, a, "distance")).union(
        sj.sets.select("g", "set_id", "set_id", F.lit(0.0)))
    by_set = near.select("g", F.hex("set_id").alias("of"), F.lit(None).cast("string").alias("own"), "other", "distance", (F.col("set_id") == F.col("other")).alias("itself"))
    by_url = several.join(near, ["g", "set_id"]).groupBy("g", "url", "other").agg(F.min("distance").alias("distance"))
    reach = materialize(by_set.union(by_url.select("g", F.concat(F.lit("u"), "url"), "url", "other", "distance", F.lit(False))), "reachable-sets")

    one_url = F.col("rep_url") == F.col("max_url")
    alone = one_url & (F.col("itself") | F.coalesce(F.col("own") == F.col("rep_url"), F.lit(False)))  # no neighbour holds this set
    n_single = single.groupBy("g", "set_id").agg(F.count(F.lit(1)).alias("n_single"))
    others = sj.sets.select("g", "set_id", "rep_url", "max_url").join(n_single, ["g", "set_id"], "left").withColumnRenamed("set_id", "other")
    counts = reach.join(others, ["g", "other"]).groupBy("g", "of").agg(
        F.coalesce(F.sum("n_single"), F.lit(0)).alias("n_single"), F.min(F.when(~alone, F.col("distance"))).alias("min_distance"))
    listed = reach.join(several.withColumnRenamed("set_id", "other"), ["g", "other"]).filter("own is null or own <> url").select("g", "of", "url").distinct()
    counts = materialize(counts.join(listed.groupBy("g", "of").agg(F.count(F.lit(1)).alias("n_listed")), ["g", "of"], "left").fillna(0, ["n_listed"]), "neighbour-counts")
    # a single-set url is itself among its set's urls
    vertices = single.select("g", F.hex("set_id").alias("of"), "url", F.lit(1).alias("itself")).union(several.select("g", F.concat(F.lit("u"), "url"), "url", F.lit(0)).distinct())
    degree = F.col("n_single") + F.col("n_listed") - F.col("itself")
    return vertices.join(counts, ["g", "of"]).select("g", "url", degree.alias("degree"), "min_distance").filter("degree > 0")


def edge_vertex_keys(sj: SetJoin) -> DataFrame:
    """(g, url) of every vertex with at least one link, without enumerating pairs."""
    multi = sj.sets.filter(F.col("rep_url") != F.col("max_url")).select("g", "set_id")
    linked = sj.links.select("g", F.col("set_a").alias("set_id")).union(
        sj.links.select("g", F.col("set_b").alias("set_id"))
    )
    keys = multi.union(linked).distinct()
    return sj.members.join(keys, ["g", "set_id"], "left_semi").select("g", "url").distinct()


def cluster_members(docs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Every input row with its cluster and whether it is the copy kept."""
    graph = token_graph(docs, threshold)
    # rows that differ in their text only look the same in the result, so texts needn't travel;
    # stored once, as numbering the rows again could give other ids
    rows = materialize(graph.rows.select("g", "url", "processed_at", "file_path").withColumn("rid", F.monotonically_increasing_id()), "numbered-rows")
    clustered = rows.join(graph.vertex_labels, ["g", "url"])
    first = F.min(F.struct("processed_at", "url", "file_path", "rid")).alias("k")
    kept = clustered.groupBy("g", "component_id").agg(first).select("k.rid", F.lit(True).alias("is_kept"))
    return clustered.join(kept, "rid", "left").select(
        group_language(F.col("g")).alias("language"), "component_id", "url", "processed_at", "file_path",
        F.coalesce("is_kept", F.lit(False)).alias("is_kept"),
    )


def survivor_distance(docs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Distance of every row's token set to its cluster's kept row's set (null without words).

    Texts are dealt out only for rows that share their cluster; any other row is the one kept.
    """
    graph = token_graph(docs, threshold)
    cluster = ["g", "component_id"]
    with temporary_tables():
        n_rows = graph.rows.groupBy("g", "url").agg(F.count(F.lit(1)).alias("n_rows")).join(graph.vertex_labels, ["g", "url"])
        shared = n_rows.groupBy(*cluster).agg((F.sum("n_rows") > 1).alias("is_shared"))
        labels = keep(materialize(graph.vertex_labels.join(shared, cluster), "shared-clusters"))
        rows = materialize(graph.rows.join(labels.filter("is_shared"), ["g", "url"]).select(*cluster, *ORDER_FIELDS), "shared-cluster-rows")
        kept = rows.groupBy(*cluster).agg(F.min(F.struct(*ORDER_FIELDS)).alias("k")).select(*cluster, F.col("k.raw_text").alias("kept_text"))
        kept = materialize(kept, "shared-cluster-texts")
        text, kept_text = F.col("raw_text"), F.col("kept_text")
        distance = F.when(has_word_text(text) & has_word_text(kept_text), jaccard_distance(token_set(tokenize(text)), token_set(tokenize(kept_text))))
        measured = keep(materialize(rows.join(kept, cluster).select(*cluster, "url", "processed_at", distance.alias("distance")), "survivor-distances"))
    alone = graph.rows.join(labels.filter("not is_shared"), ["g", "url"]).select(*cluster, "url", "processed_at", F.when(F.col("linkable"), 0.0).alias("distance"))
    return measured.union(alone).select(group_language(F.col("g")).alias("language"), "component_id", "url", "processed_at", "distance")


def set_similarity_join_rows(rows: DataFrame, threshold: float = 0.1, keys_fn=None) -> SetJoin:
    """Set-similarity join of the linkable prepared rows (no clustering)."""
    return set_similarity_join(rows.filter(F.col("linkable")).select("g", "url", "elems"), threshold, keys_fn=keys_fn)


def token_graph_join(docs: DataFrame, threshold: float = 0.1) -> SetJoin:
    """Set-similarity join on token sets of raw documents."""
    return set_similarity_join_rows(token_rows(docs), threshold)
