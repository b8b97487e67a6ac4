"""Exchanging packed positions between parts of a corpus.

Finding repeats means asking of very many places whether their content also stands elsewhere. One row
per place would cost more than the text itself, so the corpus is written as numbered chunks of a few
megabytes, and each chunk sends, for every bucket of keys, one row of packed numbers. Buckets answer
with positions in the chunk. A chunk sends each key once, however often it holds it, so a passage in a
third of all documents costs its bucket one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.steps import in_arrow, keyed, stored
from crawlsift.llm.words import CHUNK_BYTES, Texts, text_chunks

CHUNK = "chunk long, doc_ids array<long>, texts array<string>"


def _in_chunks(chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_chunks(batch.column(1), chunk_bytes):
                n = len(texts.bounds) - 1
                part = batch.slice(texts.first_row, n)
                whole = pa.array([0, n], pa.int32())
                lists = [pa.ListArray.from_arrays(whole, part.column(0)), pa.ListArray.from_arrays(whole, part.column(1).cast(pa.string()))]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["chunk", "doc_ids", "texts"])
                number += 1

    return run


def chunked(docs: DataFrame, id_col: str, text_col: str, ordered: bool, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The corpus as stored chunks; with ``ordered``, chunk numbers and places in them follow the ids (null last)."""
    rows = keyed(docs, id_col, text_col)
    if ordered:
        by_id = F.col("doc_id").asc_nulls_last()
        rows = rows.repartitionByRange(by_id).sortWithinPartitions(by_id)
    return stored(in_arrow(rows, _in_chunks(chunk_bytes), CHUNK), "chunks")


def texts_of(texts: pa.Array) -> Texts:
    """A chunk's texts as one byte array."""
    whole = list(text_chunks(texts, 1 << 62))
    return whole[0] if whole else Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64))


def packed(values: np.ndarray, size: int | None = None) -> bytes:
    """The ``size`` low bytes of each value, one plane of bytes after another, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize)[:, :size].T).tobytes()


def unpacked(data: bytes, n: int, dtype: type) -> np.ndarray:
    out = np.zeros((n, np.dtype(dtype).itemsize), np.uint8)
    if n:
        planes = np.frombuffer(data, np.uint8).reshape(-1, n)
        out[:, : len(planes)] = planes.T
    return out.view(dtype)[:, 0] if n else np.zeros(0, dtype)


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, indices of its keys in their order) for every bucket that has any."""
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(ends)):
        yield int(b), order[ends[b] : ends[b + 1]]


def once(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each comes first, and whether it comes again."""
    found, first, count = np.unique(keys, return_index=True, return_counts=True)
    return found, first.astype(np.uint32), count > 1


def bucket_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def answered(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Every chunk with the list of its answers (null if it has none); they are about its own places only."""
    columns = [c for c in answers.columns if c != "chunk"]
    return chunks.join(answers.groupBy("chunk").agg(F.collect_list(F.struct(*columns)).alias("answers")), "chunk", "left")
