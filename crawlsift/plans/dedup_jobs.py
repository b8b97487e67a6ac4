"""Near-duplicate jobs over the crawled corpus (table ``crawl_docs``).

Every function takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected. See ``crawlsift.operators.dedup`` for
the algorithm and ``dedup_sql`` for the brute-force reference statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.functions.hashing import NUM_FEATURES, minhash_coefficients, minhash_signature, with_hashed_features
from crawlsift.functions.text import has_word_text, jaccard_distance, token_set, tokenize, url_host
from crawlsift.operators import dedup
from crawlsift.operators.similarity import minhash_keys, set_id
from crawlsift.session import materialize, spread, work_dir
from crawlsift.sources import corpus
from crawlsift.sources.tables import read_table


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crawl_docs")


def near_duplicate_removal(spark: SparkSession, tables: str, threshold: float = 0.1,
                           output: str | None = None) -> DataFrame:
    """One row per near-duplicate cluster: its earliest row, component_id and all member urls.

    The result is written one folder per language to ``output`` (a new work folder by
    default), replacing only the languages present, and returned as read back.
    """
    folder = output or work_dir(spark, "dedup")
    corpus.write_dedup(dedup.near_duplicate_removal(_docs(spark, tables), threshold), folder)
    return corpus.read_dedup(spark, folder)


def near_duplicate_removal_hashed(spark: SparkSession, tables: str, threshold: float = 0.1,
                                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Deduplication measured on 2^18 hashed feature buckets instead of raw tokens."""
    return dedup.near_duplicate_removal_hashed(_docs(spark, tables), threshold, num_features)


def _pairs(spark: SparkSession, tables: str, threshold: float) -> DataFrame:
    sj = dedup.token_graph_join(_docs(spark, tables), threshold)
    return dedup.vertex_pairs(sj)


def similarity_join(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Linked vertex pairs (language, url_a < url_b) with their smallest distance."""
    return _pairs(spark, tables, threshold).select(
        dedup.group_language(F.col("g")).alias("language"), "url_a", "url_b", "distance"
    )


def pair_edges(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """One undirected edge per linked vertex pair."""
    return similarity_join(spark, tables, threshold).select("language", "url_a", "url_b")


def edge_vertices(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Vertices (language, url) that take part in at least one link."""
    sj = dedup.token_graph_join(_docs(spark, tables), threshold)
    return dedup.edge_vertex_keys(sj).select(dedup.group_language(F.col("g")).alias("language"), "url")


def duplicate_graph(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Linked vertices with their degree and smallest edge distance."""
    degrees = dedup.vertex_degrees(dedup.token_graph_join(_docs(spark, tables), threshold))
    return degrees.select(dedup.group_language(F.col("g")).alias("language"), "url", "degree", "min_distance")


def connected_components(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Every vertex with its component id (smallest reachable url) and component size."""
    graph = dedup.token_graph(_docs(spark, tables), threshold)
    labels = graph.vertex_labels
    # stored, so that the join can be split at a giant component
    sizes = materialize(labels.groupBy("g", "component_id").agg(F.count(F.lit(1)).alias("component_size")), "component-sizes")
    return labels.join(sizes, ["g", "component_id"]).select(
        dedup.group_language(F.col("g")).alias("language"), "url", "component_id", "component_size"
    )


def assign_components(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Every input row with the component id of its vertex."""
    graph = dedup.token_graph(_docs(spark, tables), threshold)
    return graph.clustered().select(*dedup.DOC_COLUMNS, "component_id")


def cluster_urls(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Every cluster's member urls, sorted with repeats, and its row and url counts."""
    graph = dedup.token_graph(_docs(spark, tables), threshold)
    return dedup.cluster_summaries(graph.clustered_urls()).select(
        dedup.group_language(F.col("g")).alias("language"), "component_id", "all_urls", "n_rows", "n_urls"
    )


def earliest_per_cluster(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """The kept (earliest) row of every cluster."""
    graph = dedup.token_graph(_docs(spark, tables), threshold)
    return dedup.survivors(graph).select("url", "raw_text", "file_path", "processed_at", "language", "component_id")


def attach_cluster_urls(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Kept row of each cluster joined with the cluster's url list."""
    return dedup.near_duplicate_removal(_docs(spark, tables), threshold)


def cluster_members(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Every input row with its cluster and whether it is the copy kept."""
    return dedup.cluster_members(_docs(spark, tables), threshold)


def survivor_distance(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Distance of every row to its cluster's kept row."""
    return dedup.survivor_distance(_docs(spark, tables), threshold)


def duplicate_cluster_report(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Per language: rows in, clusters, rows removed, multi-row clusters, linked rows, largest cluster."""
    graph = dedup.token_graph(_docs(spark, tables), threshold)
    per = graph.clustered_urls().groupBy("g", "component_id").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_vertices"))
    return per.groupBy("g").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_clusters"),
        F.sum(F.when(F.col("n_rows") >= 2, 1).otherwise(0)).cast("bigint").alias("n_multi"),
        F.sum(F.when(F.col("n_vertices") >= 2, F.col("n_rows")).otherwise(0)).cast("bigint").alias("n_linked_rows"),
        F.max("n_rows").alias("largest_cluster"),
    ).select(
        dedup.group_language(F.col("g")).alias("language"), "n_rows", "n_clusters",
        (F.col("n_rows") - F.col("n_clusters")).alias("n_removed"), "n_multi", "n_linked_rows", "largest_cluster",
    )


def host_duplicate_share(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Per web host: rows, rows kept, rows removed and the removed share."""
    members = dedup.cluster_members(_docs(spark, tables), threshold)
    per = members.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("is_kept").cast("bigint")).alias("n_kept"),
    )
    return per.select(
        "host", "n_rows", "n_kept", (F.col("n_rows") - F.col("n_kept")).alias("n_removed"),
        ((F.col("n_rows") - F.col("n_kept")) / F.col("n_rows")).alias("removed_share"),
    )


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Token sets held by at least two urls of one language: first url, url and row counts."""
    rows = dedup.token_rows(_docs(spark, tables)).filter("linkable").select(
        "g", "url", set_id(F.col("elems")).alias("set_id")
    )
    per_url = rows.groupBy("g", "set_id", "url").agg(F.count(F.lit(1)).alias("c"))
    groups = per_url.groupBy("g", "set_id").agg(
        F.min("url").alias("first_url"), F.count(F.lit(1)).alias("n_urls"), F.sum("c").alias("n_rows")
    )
    return groups.filter(F.col("n_urls") >= 2).select(
        dedup.group_language(F.col("g")).alias("language"), "first_url", "n_urls", "n_rows"
    )


def revision_distance(spark: SparkSession, tables: str) -> DataFrame:
    """For each re-crawled url, the distance of every capture to the capture before it.

    Captures of one url are ordered by processed_at, raw_text (nulls first), file_path.
    The order is first resolved inside each (url, processed_at) batch, then the batches
    of a url are chained through their first and last capture, so a url captured
    millions of times is split across as many tasks as it has batches.
    """
    docs = spread(_docs(spark, tables))
    toks = tokenize(F.col("raw_text"))
    rows = docs.select(
        "url", "processed_at", "raw_text", "file_path",
        token_set(toks).alias("elems"), has_word_text(F.col("raw_text")).alias("linkable"),
    )
    within = Window.partitionBy("url", "processed_at").orderBy(F.col("raw_text").asc_nulls_first(), "file_path")
    ranked = (
        rows.withColumn("pos", F.row_number().over(within))
        .withColumn("prev", F.lag(F.struct("elems", "linkable")).over(within))
        .withColumn("n_in_batch", F.count(F.lit(1)).over(Window.partitionBy("url", "processed_at")))
    )
    last_rows = ranked.filter(F.col("pos") == F.col("n_in_batch")).select(
        "url", F.col("processed_at").alias("batch_at"), F.struct("elems", "linkable").alias("last")
    )
    batch_order = Window.partitionBy("url").orderBy("batch_at")
    chained = last_rows.select(
        "url", "batch_at",
        F.lead("batch_at").over(batch_order).alias("next_batch"),
        "last",
    ).filter(F.col("next_batch").isNotNull())
    firsts = ranked.filter(F.col("pos") == 1).join(
        chained.select("url", F.col("next_batch").alias("processed_at"), F.col("batch_at").alias("prev_batch"),
                       F.col("last").alias("prev_last")),
        ["url", "processed_at"],
    ).select("url", "processed_at", F.col("prev_batch").alias("prev_processed_at"), "elems", "linkable",
             F.col("prev_last").alias("p"))
    inner = ranked.filter(F.col("pos") > 1).select(
        "url", "processed_at", F.col("processed_at").alias("prev_processed_at"), "elems", "linkable",
        F.col("prev").alias("p"),
    )
    both = firsts.unionByName(inner)
    return both.select(
        "url", "processed_at", "prev_processed_at",
        F.when(F.col("linkable") & F.col("p.linkable"), jaccard_distance(F.col("elems"), F.col("p.elems")))
        .alias("distance"),
    )


def minhash_candidate_pairs(spark: SparkSession, tables: str, threshold: float = 0.1,
                            num_hash_tables: int = 5, num_features: int = NUM_FEATURES,
                            seed: int = 1) -> DataFrame:
    """Approximate similar pairs: candidates share a MinHash value, verified on bucket sets."""
    coeffs = minhash_coefficients(num_hash_tables, seed)
    rows = dedup.bucket_rows(_docs(spark, tables), num_features)
    sj = dedup.set_similarity_join_rows(
        rows, threshold, keys_fn=lambda sets: minhash_keys(sets, minhash_signature(F.col("elems"), coeffs))
    )
    return dedup.vertex_pairs(sj).select(
        dedup.group_language(F.col("g")).alias("language"), "url_a", "url_b", "distance"
    )


def cluster_size_histogram(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Per language and cluster size (rows), how many clusters have that size; for tuning the threshold."""
    graph = dedup.token_graph(_docs(spark, tables), threshold)
    sizes = graph.clustered().groupBy("g", "component_id").agg(F.count(F.lit(1)).alias("cluster_rows"))
    return sizes.groupBy("g", "cluster_rows").agg(F.count(F.lit(1)).alias("n_clusters")).select(
        dedup.group_language(F.col("g")).alias("language"), "cluster_rows", "n_clusters"
    )


def dedup_savings_by_batch(spark: SparkSession, tables: str, threshold: float = 0.1) -> DataFrame:
    """Per micro-batch (processed_at): rows in, rows kept and rows deduplication removes."""
    members = dedup.cluster_members(_docs(spark, tables), threshold)
    per = members.groupBy(F.col("processed_at").alias("batch_at")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("is_kept").cast("bigint")).alias("n_kept")
    )
    return per.select("batch_at", "n_rows", "n_kept", (F.col("n_rows") - F.col("n_kept")).alias("n_removed"))


def hashed_term_frequencies(spark: SparkSession, tables: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Every row's tokens hashed into ``num_features`` buckets: a map bucket -> token count."""
    docs = spread(_docs(spark, tables)).select("url", "processed_at", tokenize(F.col("raw_text")).alias("tokens"))
    return with_hashed_features(docs, "tokens", num_features).select("url", "processed_at", "features")


def minhash_signatures(spark: SparkSession, tables: str, num_hash_tables: int = 5,
                       num_features: int = NUM_FEATURES, seed: int = 1) -> DataFrame:
    """Every row's MinHash signature over its non-zero buckets (null without buckets)."""
    coeffs = minhash_coefficients(num_hash_tables, seed)
    feats = hashed_term_frequencies(spark, tables, num_features)
    return feats.select("url", "processed_at",
                        minhash_signature(F.sort_array(F.map_keys("features")), coeffs).alias("signature"))
