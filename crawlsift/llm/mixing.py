"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words, so each of its documents should be taken the same, usually
fractional, number of times. The whole part is taken at once. For the rest, documents meet in pairs: one
hands words to the other until one of the two is taken in full or not at all, and chance decides which
way, so that no document is favoured. The words of a pair stay the same, so a source's sum does too.

Documents meet in groups of a few thousand. Each group leaves at most one undecided document, and these
meet again in a tree of groups, until each source has at most one left. It alone moves a source off its
target. Groups and chances follow from hashes of the documents, so a rerun decides alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.steps import in_arrow, stored

GROUP_DOCS = 4096
_ROW_BITS = 33  # monotonically_increasing_id holds the row within its partition in these bits


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Rows of (source, source_size, n_docs) with ``number``, their place in source order, and ``target``.

    The weights go to the sources by code point, null last, and start again when they end. Together the
    targets are all words there are. A source stops at ``most`` times its own size; what it leaves goes
    to the others by weight.
    """
    by_name = F.col("source").asc_nulls_last()
    ordered = stored(sources.repartitionByRange(by_name).sortWithinPartitions(by_name).withColumn("at", F.monotonically_increasing_id()), "mix-sources")
    part = F.shiftright("at", _ROW_BITS).alias("part")
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per partition
    firsts = ordered.groupBy(part).count().select("part", F.coalesce(before, F.lit(0)).alias("first"))
    number = F.col("first") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    rows = ordered.withColumn("part", part).join(firsts, "part").withColumn("number", number).withColumn("weight", weight)
    rows = stored(rows.select("source", "source_size", "n_docs", "number", "weight"), "mix-weights")

    limit = F.col("source_size") * most
    rest, left, n_stopped = 0, 1, -1  # words and weights of the sources that haven't stopped
    while True:
        target = F.col("weight") * F.lit(rest).cast("long") / left
        stops = target > limit
        now = rows.agg(F.count_if(stops), F.sum("source_size"), F.sum(F.when(stops, limit)), F.sum(F.when(~stops, F.col("weight")))).first()
        stopped, total, given, weight_left = (value or 0 for value in now)
        if stopped == n_stopped or not total:
            return rows.select("source", "source_size", "n_docs", "number", F.least(target, limit.cast("double")).alias("target"))
        rest, left, n_stopped = total - given, weight_left, stopped


def paired(sizes: list[int], chances: list[float], draws: list[float], groups: list) -> int | None:
    """Lets the documents of each group meet, changing ``chances``; returns where the last group's undecided one is."""
    held = None
    for i, chance in enumerate(chances):
        if held is not None and groups[held] != groups[i]:
            held = None
        if not 0 < chance < 1:
            continue
        if held is None:
            held = i
            continue
        mine, ours = chances[held] * sizes[held], chance * sizes[i]
        room, free = sizes[held] - mine, sizes[i] - ours
        give, take = min(mine, free), min(room, ours)
        if draws[i] * (give + take) < take:  # the held one gives
            chances[held] = 0.0 if mine <= free else (mine - give) / sizes[held]
            chances[i] = 1.0 if free <= mine else (ours + give) / sizes[i]
        else:
            chances[held] = 1.0 if room <= ours else (mine + take) / sizes[held]
            chances[i] = 0.0 if ours <= room else (ours - take) / sizes[i]
        held = next((k for k in (held, i) if 0 < chances[k] < 1), None)
    return held


def _paired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with their new chances; the undecided one of an unfinished group waits for the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.Table.from_batches([*waiting, batch]).combine_chunks().to_batches()[0]
        column = {name: batch.column(name).to_pylist() for name in ("size", "chance", "draw", "number", "group")}
        chances = column["chance"]
        held = paired(column["size"], chances, column["draw"], list(zip(column["number"], column["group"])))
        at = batch.schema.get_field_index("chance")
        batch = batch.set_column(at, "chance", pa.array(chances, pa.float64()))
        if held is None:
            waiting = []
            yield batch
        else:
            waiting = [batch.slice(held, 1)]
            yield batch.filter(pa.array(np.arange(batch.num_rows) != held))
    yield from waiting


def _chance(key: str, turn: int) -> Column:
    """A number from 0 to below 1 that follows from the row's key."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(turn)), 11) * F.lit(2.0**-53)


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", group_docs: int = GROUP_DOCS, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, source, copies.

    ``size`` counts words, ``target`` is what the document's source should give (see ``source_targets``),
    and ``taken`` is ``copies`` times the size. Copies differ by one at most within a source, and a
    source's taken words differ from its target by less than one document. A null source is a source of
    its own; null and empty texts have no words and give none. Repeated rows are documents of their own.
    An empty table gives no rows.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    doc_id = F.col(id_col).cast("long")
    sized = stored(docs.select(doc_id.alias("doc_id"), words.alias("size"), F.col(source_col).cast("string").alias("source"), F.xxhash64(F.lit(seed), doc_id, text_col).alias("key")), "mix-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")), weights, most)
    groups = F.ceil(F.col("n_docs") / group_docs)
    sources = stored(sources.select(F.col("source").alias("of"), "source_size", "target", "number", groups.alias("groups")), "mix-targets")

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    undecided = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", "source", "key", "number", F.pmod("key", "groups").alias("group"), F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance")
    )
    left = sources.agg(F.max("groups")).first()[0] or 1
    rounds, turn = [], 0
    while True:
        rows = undecided.withColumn("draw", _chance("key", turn)).repartition("number", "group").sortWithinPartitions("number", "group", "key", "doc_id", "size")
        met = stored(in_arrow(rows, _paired_rows, rows.schema.simpleString().removeprefix("struct<").removesuffix(">")), "mix-round")
        turn += 1
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        rounds.append(met.filter(~is_open))
        undecided = met.filter(is_open).drop("draw")
        if left == 1:
            break
        left = -(-left // group_docs)
        undecided = undecided.withColumn("group", F.floor(F.col("group") / group_docs))
    result = undecided.withColumn("chance", (_chance("key", turn) < F.col("chance")).cast("double"))
    for decided in rounds:
        result = result.unionByName(decided.drop("draw"))
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return result.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source", copies.alias("copies"))
