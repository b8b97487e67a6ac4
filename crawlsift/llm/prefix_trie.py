"""A trie of conversations that begin alike.

Every conversation is rebuilt from the first turns of another one, its base, and its own later turns. No
text is put together for that. A turn is referred to by a digest of its content, and a run of turns has a
fingerprint that is composed from those of its parts: runs (n, g) and (m, k) joined are (n + m, g + b**n * k).
So the fingerprint of every rebuilt prefix follows from those of a base's head and of the own turns.

Prefixes with the same length and fingerprint are a node. All members must refer to the same last turn.
As the fingerprint without that turn is then the same too, this holds for every turn before it, and the
prefixes are equal. Where a node fails this, all is done again with another multiplier b.

What lies below a node is summed up without walking the trie. Each node counts towards the conversation
with its smallest id, and those of one conversation are the end of its path. So every conversation adds
one sum to each node above that end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.steps import in_arrow, stored

HEAD_CHOICES = 6  # a conversation takes fewer turns than this from its base
BASE_STEP = 100  # ids from one multiple of this to the next have the same base
_PRIMES = (2**31 - 1, 2**31 - 19)
_MULTIPLIERS = ((1_103_515_245, 1_220_703_125), (742_938_285, 630_360_016), (950_706_376, 1_343_714_438))
_BLOCK = 4096  # turns of one conversation that are summed in one window
_RUN = "part int, conv_id long, place long, before_0 long, before_1 long, after_0 long, after_1 long, ref_0 long, ref_1 long, chars long"
_NODE = ["depth", "print"]


def powers(multipliers: tuple[int, int], exponents: np.ndarray) -> np.ndarray:
    """Both multipliers to each exponent, modulo their primes, in two columns."""
    primes = np.array(_PRIMES, np.uint64)
    result, factor = np.ones((len(exponents), 2), np.uint64), np.array(multipliers, np.uint64)
    while exponents.any():
        result = np.where((exponents & 1).astype(bool)[:, None], result * factor % primes, result)
        factor, exponents = factor * factor % primes, exponents >> 1
    return result


def _runs(multipliers: tuple[int, int]):
    """Sorted turns with their place and the fingerprints before and after them, counted from the task's first turn of a conversation."""
    primes = np.array(_PRIMES, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, length, total = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids = batch.column("conv_id").to_numpy()
            refs = np.frombuffer(b"".join(batch.column("ref").to_pylist()), np.int64).reshape(n, -1)[:, :2]
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            stretch = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
            place = np.arange(n) - starts[stretch]
            goes_on = last == ids[0]
            if goes_on:
                place[stretch == 0] += length
            terms = refs.view(np.uint64) % primes * powers(multipliers, place) % primes
            sums = np.cumsum(terms, axis=0)
            earlier = (sums - terms)[starts]
            after = sums - earlier[stretch]
            if goes_on:
                after[stretch == 0] += total
            after %= primes
            before = (after + primes - terms) % primes
            last, length, total = ids[-1], place[-1] + 1, after[-1]
            columns = [np.full(n, part, np.int32), ids, place, *before.T, *after.T, *refs.T]
            arrays = [pa.array(np.ascontiguousarray(c).astype(np.int64) if i else c) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([*arrays, batch.column("chars")], [c.split()[0] for c in _RUN.split(", ")])

    return run


def _numbered(turns: DataFrame, multipliers: tuple[int, int]) -> DataFrame:
    """The turns in order with their place in the whole conversation; a long one may spread over many tasks."""
    near = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    ordered = turns.repartitionByRange(*near, F.substring("text", 1, 64)).sortWithinPartitions(*near, "text")
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    runs = stored(in_arrow(ordered.select("conv_id", F.unhex(F.sha2(content, 256)).alias("ref"), F.length("text").cast("long").alias("chars")), _runs(multipliers), _RUN), "turn-runs")

    ends = runs.groupBy("part").agg(F.min("conv_id"), F.max(F.struct("conv_id", "place", "after_0", "after_1"))).orderBy("part").collect()
    carried, open_run = [], (None, 0, 0, 0)
    for part, first, (conv_id, place, *prints) in ends:  # a row per task
        length = place + 1
        if first == open_run[0]:
            factors = powers(multipliers, np.array([open_run[1]]))[0].tolist()
            carried.append((part, *open_run, *factors))
            if first == conv_id:
                length += open_run[1]
                prints = [(g + f * k) % p for g, f, k, p in zip(open_run[2:], factors, prints, _PRIMES)]
        open_run = (conv_id, length, *prints)
    if not carried:
        return runs.drop("part")
    earlier = turns.sparkSession.createDataFrame(carried, "part int, conv_id long, length long, print_0 long, print_1 long, factor_0 long, factor_1 long")
    joined = runs.join(F.broadcast(earlier), ["part", "conv_id"], "left")
    moved = {f"{side}_{k}": F.when(F.col("length").isNull(), F.col(f"{side}_{k}")).otherwise((F.col(f"print_{k}") + F.col(f"factor_{k}") * F.col(f"{side}_{k}")) % p) for side in ("before", "after") for k, p in enumerate(_PRIMES)}
    return joined.withColumns({"place": F.col("place") + F.coalesce("length", F.lit(0)), **moved}).select(*[c for c in runs.columns if c != "part"])


def _head_length(conv_id: Column) -> Column:
    return F.crc32(conv_id.cast("string")) % HEAD_CHOICES


def _print(parts: list[Column]) -> Column:
    return F.shiftleft(parts[0], 31).bitwiseOR(parts[1])


def _paths(turns: DataFrame, multipliers: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Every rebuilt conversation with its number of turns, and a row for every turn that it has."""
    fields = ["place", "before_0", "before_1", "after_0", "after_1", "ref_0", "ref_1", "chars"]
    head = F.sort_array(F.collect_list(F.struct(*fields)))  # fewer than HEAD_CHOICES turns
    heads = turns.filter((F.col("conv_id") % BASE_STEP == 0) & (F.col("place") < HEAD_CHOICES - 1)).groupBy(F.col("conv_id").alias("base")).agg(head.alias("head"))
    skipped = F.max(F.when(F.col("place") == _head_length(F.col("conv_id")) - 1, F.struct("after_0", "after_1")))
    own = turns.groupBy("conv_id").agg((F.max("place") + 1).alias("n_own"), skipped.alias("skipped"))
    own = own.withColumn("base", F.col("conv_id") - F.col("conv_id") % BASE_STEP).withColumn("skips", _head_length(F.col("conv_id")))
    head = F.coalesce(F.slice("head", F.lit(1), F.col("skips").cast("int")), F.array().cast(heads.schema["head"].dataType))
    convs = own.join(heads, "base", "left").withColumn("head", head).withColumn("taken", F.size("head").cast("long"))
    convs = stored(convs.withColumn("n_turns", F.col("taken") + F.greatest(F.col("n_own") - F.col("skips"), F.lit(0))), "conversation-heads")

    from_base = convs.select("conv_id", "n_turns", F.explode("head").alias("t")).select(
        "conv_id", "n_turns", (F.col("t.place") + 1).alias("depth"), _print([F.col("t.after_0"), F.col("t.after_1")]).alias("print"), _print([F.col("t.before_0"), F.col("t.before_1")]).alias("above"), "t.ref_0", "t.ref_1", "t.chars"
    )

    # own turns stand (skips - taken) places further to the front than in their conversation
    inverses = [[pow(b, -i, p) for i in range(HEAD_CHOICES)] for b, p in zip(multipliers, _PRIMES)]

    def moved(side: str) -> Column:
        parts = []
        for k, p in enumerate(_PRIMES):
            start = F.coalesce(F.try_element_at("head", F.lit(-1))[f"after_{k}"], F.lit(0))
            factor = F.element_at(F.array(*[F.lit(i).cast("long") for i in inverses[k]]), (F.col("skips") - F.col("taken") + 1).cast("int"))
            rest = (F.col(f"{side}_{k}") + p - F.coalesce(F.col("skipped")[f"after_{k}"], F.lit(0))) % p
            parts.append((F.when(F.col("taken") > 0, start).otherwise(0), factor, rest, p))
        return _print([(start + factor * rest) % p for start, factor, rest, p in parts])

    later = turns.filter(F.col("place") >= _head_length(F.col("conv_id"))).join(convs.drop("n_own", "base"), "conv_id")
    of_own = later.select("conv_id", "n_turns", (F.col("place") + 1 - F.col("skips") + F.col("taken")).alias("depth"), moved("after").alias("print"), moved("before").alias("above"), "ref_0", "ref_1", "chars")
    return convs.select("conv_id", "n_turns"), stored(from_base.unionByName(of_own), "conversation-paths")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids from sorted pieces, holding one piece at a time."""
    node, digest = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([digest.hexdigest()])], [*_NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for key, pieces in groupby(zip(*[batch.column(c).to_pylist() for c in (*_NODE, "ids")]), lambda row: row[:2]):
            if key != node:
                if node:
                    done.append(closed())
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(ids for *_, ids in pieces).encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node:
        yield closed()


def _ends(ends: DataFrame) -> DataFrame:
    """Each node's digest of the ids that end there; a node's ids are sorted and written in pieces by many tasks."""
    pieces = ends.repartitionByRange(*_NODE, "conv_id").withColumn("part", F.spark_partition_id()).groupBy("part", *_NODE).agg(F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return in_arrow(pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").select(*_NODE, "ids"), _digests, "depth long, print long, ends_sha256 string")


def _below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """(depth, print, n_leaves, saved_tokens) of every node but the root, with all that lies below it."""
    adds = nodes.filter("depth > 0").select(*_NODE, "conv_id", F.floor(F.col("depth") / _BLOCK).alias("block"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves"))
    sums = [F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")]
    deeper = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    in_block = adds.select(*_NODE, "conv_id", "block", F.sum("saved").over(deeper).alias("saved"), F.sum("leaves").over(deeper).alias("leaves"))
    next_blocks = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = adds.groupBy("conv_id", "block").agg(*sums).select("conv_id", "block", F.sum("saved").over(next_blocks).alias("more_saved"), F.sum("leaves").over(next_blocks).alias("more_leaves")).filter("more_saved is not null")
    own = in_block.join(blocks, ["conv_id", "block"], "left").select(*_NODE, (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"))
    totals = adds.groupBy("conv_id").agg(F.min("depth").alias("top"), *sums).filter("saved > 0 or leaves > 0")
    from_others = paths.select("conv_id", *_NODE).join(totals, "conv_id").filter("depth < top").select(*_NODE, "saved", "leaves")
    return own.unionByName(from_others).groupBy(*_NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    Reads conv_id, turn, role and text; other columns play no part. A node is a distinct sequence of first
    turns of rebuilt conversations, from the root without turns; ``conv_id`` is the smallest of the
    ``n_convs`` conversations that begin with it. ``saved_tokens`` counts the characters that storing each
    node of the subtree once saves, and ``ends_sha256`` stands for the ids of conversations that end there.

    A null turn comes first; equal turns go by role, then text. Null roles and texts are empty ones.
    Repeated rows are turns of their own. Rows without a conv_id belong to no conversation and are left
    out. Without conversations there is no node.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text")).filter("conv_id is not null")
    for multipliers in _MULTIPLIERS:
        convs, paths = _paths(_numbered(turns, multipliers), multipliers)
        refs = [side(ref).alias(f"{name}_{ref}") for ref in ("ref_0", "ref_1") for name, side in (("low", F.min), ("high", F.max))]
        nodes = stored(paths.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.min("above").alias("above"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), *refs), "trie-nodes")
        if nodes.filter("low_ref_0 <> high_ref_0 or low_ref_1 <> high_ref_1").isEmpty():
            break
    else:
        raise RuntimeError("different prefixes have the same fingerprint under every multiplier")

    first, n_convs = convs.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    columns = [*_NODE, "conv_id", "above", "n_convs", "chars"]
    root = [(0, 0, first, None, n_convs, 0)] if n_convs else []
    nodes = nodes.select(*columns).union(conversations.sparkSession.createDataFrame(root, "depth long, print long, conv_id long, above long, n_convs long, chars long"))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("print")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "trie-linked")

    n_leaves, saved = nodes.agg(F.count_if(F.col("n_children") == 0), F.sum((F.col("n_convs") - 1) * F.col("chars"))).first()
    parents = nodes.filter("n_children > 0 and depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("print").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    low, high = nodes.filter("depth > 1").join(parents, ["depth", "above"]), nodes.filter("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(first).cast("long")))
    ends = paths.filter("depth = n_turns").select(*_NODE, "conv_id").union(convs.filter("n_turns = 0").select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    result = low.unionByName(high).join(_below(nodes, paths), _NODE, "left").join(_ends(ends), _NODE, "left")
    of_root = lambda name, value: F.when(F.col("depth") == 0, F.lit(value).cast("long")).otherwise(F.col(name)).alias(name)
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", of_root("n_leaves", n_leaves), of_root("saved_tokens", saved), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
