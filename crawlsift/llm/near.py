"""Near-duplicate documents by circulant MinHash, with exact confirmation.

Two fixed permutations of the 32-bit integers give every signature coordinate: the first scatters
a document's shingles once, the second, circularly shifted by k, gives coordinate k as the smallest
value it takes over the set (Li and Li, "C-MinHash", 2021). Coordinates are cut into bands; documents
that agree on a band become candidates, and a link counts only if the full sets confirm it.

Large groups of similar documents never turn into all their pairs:

1. documents with equal sets collapse to one representative;
2. in each band bucket every member is compared with one leader, and confirmed links are merged;
3. only documents whose bucket still spans several components are searched further, through an
   index of each set's rarest shingles. Two sets that are similar enough must share one of those, and
   early enough for the rest to agree (prefix and positional filtering), so no link is lost, while
   documents that merely stem from one original are seldom compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.steps import discard, in_arrow, keyed, stored
from crawlsift.llm.words import Texts, mix, powers, text_chunks, words_of
from crawlsift.operators.components import component_labels

_ORDER = 0xC2B2AE3D27D4EB4F
_RARITY_BUCKETS = 1 << 18


def _scatter(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """For each text, its distinct shingles as sorted 64-bit hashes; a shorter text is one shingle."""
    found = words_of(texts, lower=True)
    weight = powers(_ORDER, width + 1)
    n = len(found.hashes)
    full = np.zeros(max(n - width + 1, 0), np.uint64)
    for j in range(width):
        full += found.hashes[j : n - width + 1 + j] * weight[j]
    full = mix(full)
    out = []
    for start, end in zip(found.first[:-1], found.first[1:]):
        if end - start >= width:
            out.append(np.unique(full[start : end - width + 1]))
        else:
            short = found.hashes[start:end]
            whole = np.sum(short * weight[: len(short)], keepdims=True) + weight[width:] * np.array([len(short)], np.uint64)
            out.append(mix(whole) if len(short) else short)
    return out


def signature_bands(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    scattered = _scatter(values.astype(np.uint32) ^ (values >> np.uint64(32)).astype(np.uint32))
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for shift in range(band * rows, (band + 1) * rows):
            key = mix(key * np.uint64(_ORDER) + np.minimum.reduceat(_scatter(scattered + np.uint32(shift)), starts))
        keys[:, band] = key
    return keys


def _signatures(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for texts in text_chunks(batch.column(1)):
                sets = shingle_sets(texts, width)
                sizes = np.array([len(s) for s in sets], np.int64)
                prints = np.array([[np.sum(mix(s), dtype=np.uint64), np.sum(mix(~s), dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
                filled = np.flatnonzero(sizes)
                keys = signature_bands([sets[i] for i in filled], bands, rows).view(np.int64).ravel() if len(filled) else np.zeros(0, np.int64)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first_row, len(sets)), pa.array(sizes), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))],
                    ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
                )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                sets = shingle_sets(texts, width)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(sets)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "shingles"]
                )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return pairs.join(left, "a").join(right, "b").withColumn("shared", shared).filter(100 * F.col("shared") >= percent * union).select("a", "b").distinct()


def _rarest(counts: np.ndarray, percent: int):
    """Each set's rarest shingles, as many as any set that is similar enough must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, root = batch.column("doc_id").to_numpy(), batch.column("root").to_numpy()
            lists = batch.column("shingles")
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            keys, of, rank = [], [], []
            for i in range(len(ids)):
                s = values[ends[i] : ends[i + 1]]
                take = len(s) - math.ceil(len(s) * percent / 100) + 1
                keys.append(s[np.lexsort((s, counts[s & (_RARITY_BUCKETS - 1)]))[:take]])
                of.append(np.full(take, i))
                rank.append(np.arange(take))
            of = np.concatenate(of)
            size = np.diff(ends)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ids[of]), pa.array(root[of]), pa.array(size[of].astype(np.int64)), pa.array(np.concatenate(rank))], ["key", "doc_id", "root", "size", "rank"])

    return run


def _labels(links: DataFrame) -> DataFrame:
    return component_labels(links.select(F.lit(0).alias("g"), "a", "b")).select(F.col("url").alias("doc_id"), F.col("component_id").alias("root"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, width: int = 5, bands: int = 20, rows: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when ``100 * shared >= percent * union`` over their distinct shingles of
    ``width`` words (A-Z lower-cased); ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that document. With 20 bands of 5 a pair at 85 % is missed once in 100,000.

    Null, empty and wordless texts have no shingles, no links, and stay. A row without an id is never
    linked: its component_id is null and it stays. Rows that share an id count as one document.
    An empty table gives an empty result.
    """
    signed = stored(in_arrow(keyed(docs, id_col, text_col), _signatures(width, bands, rows), "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"), "near-signatures")
    same_set = ["n_shingles", "print_a", "print_b"]
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy(*same_set).agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands")), "near-classes")

    members = classes.select("rep", F.explode("bands").alias("key"))
    buckets = stored(members.groupBy("key").agg(F.min("rep").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n"), "near-buckets")
    in_buckets = stored(members.join(buckets, "key"), "near-members")
    wanted = in_buckets.select(F.col("rep").alias("doc_id")).distinct()
    sets = stored(in_arrow(keyed(docs, id_col, text_col).join(wanted.hint("merge"), "doc_id", "left_semi"), _sets(width), "doc_id long, shingles array<long>"), "near-sets")

    led = in_buckets.filter("rep <> leader").select(F.col("leader").alias("a"), F.col("rep").alias("b")).distinct()
    links = stored(_confirmed(led, sets, percent), "near-led")
    roots = stored(_labels(links), "near-roots")

    rooted = in_buckets.join(roots.withColumnRenamed("doc_id", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("key")
    open_docs = stored(rooted.join(stored(split, "near-split"), "key").select(F.col("rep").alias("doc_id"), "root").distinct(), "near-open")
    open_sets = sets.join(open_docs, "doc_id")
    counts = np.zeros(_RARITY_BUCKETS, np.int64)
    slot = F.expr(f"shingle & {_RARITY_BUCKETS - 1}")
    for row in open_sets.select(F.explode("shingles").alias("shingle")).groupBy(slot.alias("slot")).count().toLocalIterator():
        counts[row["slot"]] = row["count"]
    rare = stored(in_arrow(open_sets, _rarest(counts, percent), "key long, doc_id long, root long, size long, rank long"), "near-rarest")
    one, other = rare.alias("one"), rare.alias("other")
    # all that the two sets share comes at or after their first shared shingle
    enough = f"{100 + percent} * least(one.size - one.rank, other.size - other.rank) >= {percent} * (one.size + other.size)"
    across = one.join(other, F.expr(f"one.key = other.key and one.doc_id < other.doc_id and one.root <> other.root and {enough}"))
    more = stored(_confirmed(across.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct(), sets, percent), "near-links")
    # the components found so far are joined up as one vertex each
    of_a, of_b = (open_docs.select(F.col("doc_id").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab")
    between = more.join(of_a, "a").join(of_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()
    merged = stored(_labels(between).select(F.col("doc_id").alias("root"), F.col("root").alias("low")), "near-merged")

    rooted = classes.join(roots.withColumnRenamed("doc_id", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    group_of = stored(rooted.join(merged, "root", "left").select(*same_set, F.coalesce("low", "root").alias("root")), "near-groups")
    for table in (in_buckets, buckets, sets, links, roots, open_docs, rare, more, merged, classes):
        discard(table)
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("root")), F.col("doc_id"))
    return (
        signed.drop("bands").join(group_of, same_set, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
