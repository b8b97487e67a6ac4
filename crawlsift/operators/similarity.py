"""Set-similarity self-join: all pairs of element sets within a Jaccard distance.

Rows are grouped by a key column ``g`` (the language) and never compared across
groups. The join works on *distinct sets*, not rows:

1. Rows with identical sets collapse into one set (``set_id``, 128 bits of a
   SHA-256 of the canonical set), so k exact copies cost one set, not k² pairs.
2. Each set gets an *owner*: its URL when only one URL holds it, else the set
   itself. Pairs of two sets owned by the same URL cannot produce a link between
   different URLs, so they are never generated. A hub URL that holds millions of
   slightly changing texts therefore adds no quadratic work of its own.
3. Candidates share a *part* (Arasu et al., "Efficient Exact Set-Similarity Joins",
   VLDB 2006): elements are dealt by hash into one part more than two similar sets of
   that size can differ in, so at least one part is the same in both and the join is
   exact. A part holds about ten elements, so unrelated texts seldom share one, however
   small the vocabulary and large the corpus. Above a distance of ``_PARTS_UP_TO`` parts
   would get too small; *prefix filtering* (Bayardo et al. 2007; Vernica et al. 2010)
   takes over: elements are ordered by ascending group frequency and a set of size n is
   indexed under its first ``n - ceil(s*n) + 1`` elements, s = 1 - threshold. Two
   sets with Jaccard similarity >= s always share an indexed element. There, sets are
   also banded by size (sizes of similar sets differ by at most a factor 1/s) so a
   common element only pairs sets of compatible size.
4. Posting lists are hashed into chunks of about ``chunk_size`` sets per owner
   (more chunks for longer lists), so no row ever holds an unbounded list.
5. Candidate pairs are verified on the full sets with the exact double expression
   ``1 - |A ∩ B| / |A ∪ B| < threshold``.

The members, distinct sets, index keys and verified links are each written
once as tables under the checkpoint folder, since several later steps read them.
Counts and minima per key are written too before they are joined back: Spark splits
a join at a very frequent key only if neither side was grouped by that key just before.
An approximate MinHash key generator (``minhash_keys``) can replace step 3, and
``leader_pairs`` gives the linear first round used when only connectivity is
needed (see ``crawlsift.operators.dedup.build_graph``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.functions.text import jaccard_distance
from crawlsift.session import keep, materialize, ship_package, short_id, temporary_tables

# Slack applied to the similarity bound so that floating-point rounding in the
# final check (``1 - 9/10`` is just below 0.1) can never be cut by a filter.
_EPS = 1e-9

# Largest distance threshold for which sets are compared by parts (six elements each at this one).
_PARTS_UP_TO = 0.15


@dataclass
class SetJoin:
    """Result of a set-similarity self-join.

    ``members``: (g, set_id, url), one row per distinct URL holding the set.
    ``sets``: (g, set_id, rep_url, max_url, owner, n, elems), one row per distinct set.
    ``links``: (g, set_a, set_b, distance) with set_a < set_b, one row per linked pair.
    """

    members: DataFrame
    sets: DataFrame
    links: DataFrame


def _bounds(threshold: float) -> tuple[float, float]:
    if not (0.0 < threshold <= 1.0):
        raise ValueError("threshold must lie in (0, 1]")
    s_lo = (1.0 - threshold) - _EPS
    return s_lo, s_lo - 1e-6


def set_id(elems: Column) -> Column:
    """128-bit binary identity of a canonical (sorted, distinct) element array.

    Elements are joined with single spaces, which no token contains, so equal
    strings mean equal sets; the first 16 bytes of their SHA-256 keep join and
    shuffle rows small (collisions are out of reach at any corpus size).
    """
    return F.substring(F.unhex(F.sha2(F.array_join(elems.cast("array<string>"), " "), 256)), 1, 16)


def collapse_sets(rows: DataFrame, elems: str = "elems") -> tuple[DataFrame, DataFrame]:
    """Collapse linkable rows (g, url, elems) into distinct sets and set membership.

    The distinct sets and their members are each written once: every later step
    (index keys, owners, verification, pair expansion) reads them instead of tokenizing
    and grouping again. Only sets that several rows hold are dealt out; most are held by
    one, and stay where they are.
    """
    with temporary_tables():
        keyed = materialize(
            rows.select("g", "url", F.col(elems).alias("elems"), set_id(F.col(elems)).alias("set_id")),
            "similarity-rows",
        )
        members = keep(materialize(keyed.select("g", "set_id", "url").distinct(), "similarity-members"))
        per_set = keyed.groupBy(short_id("set_id").alias("short_id")).agg(F.count(F.lit(1)).alias("c"))
        repeated = materialize(per_set.filter("c > 1").select("short_id"), "similarity-repeated-sets")
        is_repeated = short_id("set_id") == F.col("short_id")
        alone = keyed.join(repeated, is_repeated, "left_anti").select("g", "set_id", F.col("url").alias("rep_url"), F.col("url").alias("max_url"), "elems")
        several = keyed.join(repeated, is_repeated, "left_semi").groupBy("g", "set_id").agg(
            F.min("url").alias("rep_url"),
            F.max("url").alias("max_url"),
            F.first("elems").alias("elems"),
        )
        sets = alone.union(several).withColumn("n", F.size("elems")).withColumn(
            "owner",
            F.when(F.col("rep_url") == F.col("max_url"), F.concat(F.lit("u"), F.col("rep_url")))
            .otherwise(F.concat(F.lit("s"), F.hex("set_id"))),
        )
        return members, keep(materialize(sets, "similarity-sets"))


def element_frequencies(sets: DataFrame) -> DataFrame:
    """(g, e, df): how many sets of a group hold each element."""
    return sets.select("g", F.explode("elems").alias("e")).groupBy("g", "e").agg(F.count(F.lit(1)).alias("df"))


def prefix_keys(sets: DataFrame, threshold: float, freq: DataFrame | None = None) -> DataFrame:
    """Index keys of every set under prefix filtering: (g, set_id, owner, n, band, key, rk).

    ``rk`` is the key's position in the set's prefix (1 = the set's rarest element). Sets are only
    comparable under the same frequencies: give ``freq`` to index sets that arrive at different
    times. Elements that it lacks count as the rarest.
    """
    s_lo, s_band = _bounds(threshold)
    exploded = sets.select("g", "set_id", "n", F.explode("elems").alias("e"))
    if freq is None:
        freq = materialize(element_frequencies(sets), "similarity-frequencies")
    if s_lo > 0:
        prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(s_lo) - F.lit(_EPS)) + 1
        band = F.floor(F.log(F.col("n").cast("double")) / F.lit(math.log(1.0 / s_band)))
    else:
        prefix_len = F.col("n")
        band = F.lit(0)
    rank = F.row_number().over(Window.partitionBy("g", "set_id").orderBy("df", "e"))
    prefixes = (
        exploded.join(freq, ["g", "e"], "left")
        .withColumn("df", F.coalesce("df", F.lit(0)))
        .withColumn("rk", rank)
        .filter(F.col("rk") <= prefix_len)
        .select("g", "set_id", "n", band.cast("int").alias("band"), F.col("e").cast("string").alias("key"), "rk")
    )
    return prefixes.join(sets.select("g", "set_id", "owner"), ["g", "set_id"])


def size_classes(threshold: float, largest: int = 1 << 31) -> tuple[np.ndarray, np.ndarray]:
    """Largest set size of each class, and the number of parts for sets up to that size.

    Similar sets are in the same class or in neighbouring ones.
    """
    s_lo, _ = _bounds(threshold)
    last = [0]
    while last[-1] < largest:
        last.append(math.floor((last[-1] + 1) / s_lo))
    ends = np.array(last, np.int64)
    return ends, np.floor(2 * ends * (1 - s_lo) / (1 + s_lo) + 1e-6).astype(np.int64) + 1


def _part_hashes(threshold: float):
    """For each set, one hash per part, as its own size class and as the next one deal out elements."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, n_parts = size_classes(threshold)
        for batch in batches:
            hashes = batch.column("hashes")
            sizes = np.diff(hashes.offsets.to_numpy())
            values = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            group = batch.column("group_hash").to_numpy(zero_copy_only=False).view(np.uint64)
            lists = []
            for up in (0, 1):
                size_class = np.searchsorted(ends, sizes) + up
                parts = n_parts[size_class]
                offsets = np.concatenate([[0], np.cumsum(parts)])
                part = values % np.repeat(parts, sizes).astype(np.uint64)
                sums = np.zeros(offsets[-1], np.uint64)
                np.add.at(sums, np.repeat(offsets[:-1], sizes) + part.astype(np.int64), values)
                number = np.arange(offsets[-1]) - np.repeat(offsets[:-1], parts)
                place = (np.repeat(size_class, parts) << 32 | number).astype(np.uint64)
                mixed = (place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ np.repeat(group, parts)
                mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + sums
                lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(mixed.view(np.int64))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("g", "set_id", "n")), *lists], ["g", "set_id", "n", "own", "next"])

    return run


def part_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """Index keys of every set from the parts that it shares with another one: (g, set_id, owner, n, band, key, rk).

    A part that only one set has gives no pair and is left out. ``rk`` is the part's number.
    """
    ship_package(sets.sparkSession)
    hashed = sets.select("g", "set_id", "n", F.xxhash64("g").alias("group_hash"), F.transform("elems", lambda e: F.xxhash64(e)).alias("hashes"))
    parts = hashed.mapInArrow(_part_hashes(threshold), "g string, set_id binary, n int, own array<bigint>, next array<bigint>")
    keys = parts.select("g", "set_id", "n", F.explode(F.array("own", "next")).alias("keys")).select("g", "set_id", "n", F.posexplode("keys").alias("pos", "key"))
    shared = materialize(keys.groupBy("key").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("key"), "similarity-shared-parts")
    rows = keys.join(shared, "key", "left_semi").select("g", "set_id", "n", F.lit(0).alias("band"), "key", (F.col("pos") + 1).alias("rk"))
    return materialize(rows, "similarity-part-keys").join(sets.select("g", "set_id", "owner"), ["g", "set_id"])


def exact_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """Index keys of which any two sets within the threshold share at least one."""
    return part_keys(sets, threshold) if threshold <= _PARTS_UP_TO else prefix_keys(sets, threshold)


def minhash_keys(sets: DataFrame, signature: Column) -> DataFrame:
    """Index keys from MinHash signatures: one key per (table, value), no size bands."""
    return sets.select(
        "g", "set_id", "owner", "n", F.lit(0).alias("band"),
        F.posexplode(signature).alias("pos", "h"),
    ).select("g", "set_id", "owner", "n", "band",
             F.concat(F.col("pos").cast("string"), F.lit(":"), F.col("h").cast("string")).alias("key"),
             (F.col("pos") + 1).alias("rk"))


def leader_pairs(keys: DataFrame, threshold: float, max_rank: int = 2) -> DataFrame:
    """(g, set_a, set_b): every set paired with the leader (smallest set id) of its rarest keys.

    At most ``max_rank`` pairs per set, so this is linear in the number of sets; it
    finds the links inside groups of near-copies, which share their rarest elements.
    """
    s_lo, _ = _bounds(threshold)
    first = keys.filter(F.col("rk") <= max_rank)
    leaders = materialize(first.groupBy("g", "key", "band").agg(F.min(F.struct("set_id", "n")).alias("lead")), "similarity-leaders")
    return (
        first.join(leaders, ["g", "key", "band"])
        .filter(F.col("set_id") != F.col("lead.set_id"))
        .filter(F.least("n", "lead.n") >= F.lit(s_lo) * F.greatest("n", "lead.n"))
        .select(
            "g",
            F.least("set_id", "lead.set_id").alias("set_a"),
            F.greatest("set_id", "lead.set_id").alias("set_b"),
        )
        .distinct()
    )


def candidate_pairs(keys: DataFrame, threshold: float, chunk_size: int = 1024) -> DataFrame:
    """Distinct candidate set pairs (g, set_a, set_b) sharing a key, with different owners."""
    s_lo, _ = _bounds(threshold)
    group = ["g", "key", "band", "owner"]
    sizes = keys.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk_size)).alias("n_chunks"))
    long_lists = materialize(sizes.filter("n_chunks > 1"), "similarity-long-lists")
    postings = materialize(
        keys.join(long_lists, group, "left")
        .withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.coalesce("n_chunks", F.lit(1))))
        .repartition(*group, "chunk")  # by chunk too, so that a long list spreads
        .groupBy(*group, "chunk")
        .agg(F.collect_list(F.struct("set_id", "n")).alias("items")),
        "similarity-postings",
    )
    idx = postings.select("g", "key", "band", F.col("owner").alias("owner_a"), F.col("items").alias("items_a"))
    probe = postings.select(
        "g", "key", F.col("band").alias("band_b"), F.col("owner").alias("owner_b"),
        F.col("items").alias("items_b"),
        F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"),
    )
    same_band = (F.col("band") == F.col("band_b")) & (F.col("owner_a") < F.col("owner_b"))
    next_band = (F.col("band") != F.col("band_b")) & (F.col("owner_a") != F.col("owner_b"))
    joined = idx.join(probe, ["g", "key", "band"]).filter(same_band | next_band)
    pairs = (
        joined.select("g", F.explode("items_a").alias("a"), "items_b")
        .select("g", "a", F.explode("items_b").alias("b"))
        .filter(F.least("a.n", "b.n") >= F.lit(s_lo) * F.greatest("a.n", "b.n"))
        .select(
            "g",
            F.least("a.set_id", "b.set_id").alias("set_a"),
            F.greatest("a.set_id", "b.set_id").alias("set_b"),
        )
    )
    return pairs.distinct()


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep candidate pairs whose exact Jaccard distance is below ``threshold``."""
    pairs = materialize(pairs, "similarity-pairs")
    short_ids = pairs.select(F.explode(F.array(short_id("set_a"), short_id("set_b"))).alias("short_id")).distinct()
    short_ids = materialize(short_ids, "similarity-asked")
    # stored, so that only these sets are dealt out for the joins
    compared = materialize(sets.select("g", "set_id", "elems").join(short_ids, short_id("set_id") == F.col("short_id"), "left_semi"), "similarity-compared")
    left = compared.select("g", F.col("set_id").alias("set_a"), F.col("elems").alias("ea"))
    right = compared.select("g", F.col("set_id").alias("set_b"), F.col("elems").alias("eb"))
    return (
        pairs.join(left, ["g", "set_a"])
        .join(right, ["g", "set_b"])
        .select("g", "set_a", "set_b", jaccard_distance(F.col("ea"), F.col("eb")).alias("distance"))
        .filter(F.col("distance") < F.lit(threshold))
    )


def set_similarity_join(rows: DataFrame, threshold: float = 0.1, elems: str = "elems",
                        chunk_size: int = 1024, keys_fn=None) -> SetJoin:
    """Exact set-similarity self-join of linkable rows (g, url, elems).

    ``keys_fn(sets) -> keys`` may replace the exact keys (see ``minhash_keys``).
    """
    members, sets = collapse_sets(rows, elems)
    with temporary_tables():
        keys = materialize(keys_fn(sets) if keys_fn is not None else exact_keys(sets, threshold), "similarity-keys")
        pairs = candidate_pairs(keys, threshold, chunk_size)
        links = keep(materialize(verify_pairs(pairs, sets, threshold), "similarity-links"))
    return SetJoin(members=members, sets=sets, links=links)
