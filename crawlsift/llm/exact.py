"""Exact duplicates by sorting content.

Rows are range-partitioned by sampled splitters over (first bytes, digest, id) of the normalised text
and sorted within each partition, on disk where needed. Equal texts are then neighbours, and a single
pass compares each text in full with the one before it. The id is part of the sort key, so a text that
a third of all rows share spreads over many partitions; the runs that touch a partition's edge, at
most two per partition, are joined up afterwards, again by their full text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.steps import in_arrow, stored

_KEY_CHARS = 24
_RUN = "doc_id long, text_sha256 string, keep_id long, group_size long, first boolean, part int, edge_text string"


def _runs(columns: list[str]):
    """Each row with its run of equal texts; ``edge_text`` is set on the first row of an edge run."""

    def closed(rows: list[pa.RecordBatch], text: str | None, edge: bool, part: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        n = len(table)
        ids = table.column("doc_id").combine_chunks()
        return batch_of(table, pa.array([ids[0].as_py()] * n, pa.int64()), np.full(n, n), np.arange(n) == 0, part, text if edge else None, edge)

    def batch_of(table, keep, size, first, part, text, edge) -> pa.RecordBatch:
        n = len(table)
        # the parts of an edge run are recognised by part >= 0
        columns_out = [table.column(c) for c in ("doc_id", "text_sha256")] + [keep, pa.array(size.astype(np.int64)), pa.array(first)]
        columns_out += [pa.array(np.full(n, part if edge else -1, np.int32)), pa.array([text] + [None] * (n - 1), pa.string()) if edge else pa.nulls(n, pa.string())]
        columns_out = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns_out + [table.column(c) for c in columns]]
        return pa.RecordBatch.from_arrays(columns_out, ["doc_id", "text_sha256", "keep_id", "group_size", "first", "part", "edge_text", *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[pa.RecordBatch] = []
        text, any_closed = None, False
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            content = batch.column("content")
            new = np.ones(n, bool)
            new[0] = text is None or content[0].as_py() != text
            new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
            rest = batch.select(["doc_id", "text_sha256", *columns])
            starts = np.flatnonzero(new)
            if not len(starts):
                held.append(rest)
                continue
            if starts[0]:
                held.append(rest.slice(0, starts[0]))
            if held:
                yield closed(held, text, not any_closed, part)
                any_closed = True
            if not any_closed and len(starts) > 1:
                yield closed([rest.slice(0, starts[1])], content[0].as_py(), True, part)
                any_closed, starts = True, starts[1:]
            if len(starts) > 1:
                inner = rest.slice(starts[0], starts[-1] - starts[0])
                size = np.diff(starts)
                at = np.repeat(starts[:-1] - starts[0], size)
                yield batch_of(pa.Table.from_batches([inner]), inner.column("doc_id").take(pa.array(at)), np.repeat(size, size), np.arange(len(at)) == at, part, None, False)
            held, text = [rest.slice(starts[-1])], content[int(starts[-1])].as_py()
        if held:
            yield closed(held, text, True, part)

    return run


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256; with ``carry``, also ``row``, the input row.

    Texts are equal when identical after each run of space and 0x09-0x0D became one space; null
    counts as empty. The smallest id of a group stays. Of rows that repeat that id, one stays; rows
    without an id stay only where their whole group has none. An empty table gives an empty result.
    """
    content = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    extra = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if carry else []
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), content.alias("content"), *extra).withColumn("text_sha256", F.sha2("content", 256))
    order = [F.substring("content", 1, _KEY_CHARS), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = _RUN + (f", row {docs.schema.simpleString()}" if carry else "")
    runs = stored(in_arrow(ordered, _runs(["row"] if carry else []), schema), "exact-runs")

    edges = runs.filter("edge_text is not null").groupBy("edge_text").agg(
        F.min("text_sha256").alias("text_sha256"), F.min(F.struct(F.col("keep_id").isNull(), "keep_id", "part")).alias("low"), F.sum("group_size").alias("total")
    ).drop("edge_text")
    joined = runs.join(F.broadcast(edges), "text_sha256", "left")  # at most two rows per partition
    return joined.select(
        "doc_id",
        F.when(F.col("total").isNull(), F.col("keep_id")).otherwise(F.col("low.keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("first") & (F.col("total").isNull() | (F.col("low.part") == F.col("part")))).alias("kept"),
        "text_sha256",
        *(["row"] if carry else []),
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their columns as they were."""
    return exact_copies(docs, id_col, text_col, carry=True).filter("kept").select("row.*")
