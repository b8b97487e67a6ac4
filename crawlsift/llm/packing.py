"""Packing documents into training sequences with their lexical neighbours.

Each task indexes its documents in shards: an inverted index from token ids to BM25 weights. The
document that opens a window is its seed; the shard returns the seed's best-scoring unused neighbours,
which fill the window greedily. A document that doesn't fit is cut, and its rest opens the next window,
so windows are full. What is left at the end of a task is laid out in sequences whose lengths are
powers of two, which need no padding. No data is shuffled, and memory is bounded by a shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crawlsift.llm.steps import in_arrow, keyed
from crawlsift.llm.vocabulary import byte_level_ids

SHARD_DOCS = 1024
SHARD_TOKENS = 4 << 20
_K1, _B = 1.5, 0.75
_PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Shard:
    """An inverted index over some documents' token ids, with BM25 weights."""

    def __init__(self, docs: list[np.ndarray]):
        size = np.array([len(d) for d in docs], np.int64)
        key, count = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), size), return_counts=True)
        term, self.doc = np.divmod(key, len(docs))
        self.terms, first, spread = np.unique(term, return_index=True, return_counts=True)
        self.ends = np.append(first, len(term))
        rarity = np.maximum(np.log((len(docs) - spread + 0.5) / (spread + 0.5)), 0)
        self.weight = np.repeat(rarity, spread) * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * size[self.doc] / size.mean()))
        self.useful = rarity > 0
        self.n = len(docs)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Every document's BM25 score for the query's distinct terms."""
        found = np.flatnonzero(np.isin(self.terms, np.unique(query), assume_unique=True) & self.useful)
        if not len(found):
            return np.zeros(self.n)
        length = self.ends[found + 1] - self.ends[found]
        at = np.arange(length.sum()) + np.repeat(self.ends[found] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        return np.bincount(self.doc[at], self.weight[at], self.n)


class Packer:
    """Lays documents into windows; the open window lasts over shards."""

    def __init__(self, window: int, first_id: int):
        self.window, self.sequence, self.fill = window, first_id, 0
        self.open: list[tuple] = []
        self.seed: np.ndarray | None = None

    def _add(self, rows: list[tuple], doc_id: int | None, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            take = min(self.window - self.fill, len(ids) - at)
            self.open.append((doc_id, ids, at, take))
            at, self.fill = at + take, self.fill + take
            if self.fill == self.window:
                self._close(rows, self.open, self.window)
                self.open, self.fill, self.seed = [], 0, ids

    def _close(self, rows: list[tuple], pieces: list[tuple], length: int) -> None:
        offset = 0
        for doc_id, ids, start, take in pieces:
            rows.append((doc_id, start, take, zlib.crc32(ids[start : start + take].tobytes()), len(ids), self.sequence, offset))
            offset += take
        self.sequence += 1

    def pack(self, doc_ids: list, docs: list[np.ndarray]) -> list[tuple]:
        rows: list[tuple] = []
        index, unused, lowest = Shard(docs), np.ones(len(docs), bool), 0
        ranked_for, score = None, None
        for _ in docs:
            while not unused[lowest]:
                lowest += 1
            chosen = lowest
            if self.fill:
                if ranked_for is not self.seed:
                    ranked_for, score = self.seed, index.scores(self.seed)
                chosen = int(np.argmax(np.where(unused, score, -1)))
            else:
                self.seed = docs[chosen]
            unused[chosen] = False
            self._add(rows, doc_ids[chosen], docs[chosen])
        return rows

    def finish(self) -> list[tuple]:
        """The open window's pieces, in sequences of 1024, 512, ... tokens as its length has them."""
        rows: list[tuple] = []
        pieces, left = self.open, self.fill
        while left:
            length = room = 1 << (left.bit_length() - 1)
            now = []
            while room:
                doc_id, ids, start, take = pieces[0]
                part = min(take, room)
                now.append((doc_id, ids, start, part))
                pieces = ([(doc_id, ids, start + part, take - part)] if part < take else []) + pieces[1:]
                room -= part
            self._close(rows, now, length)
            left -= length
        return rows


def _pack(path: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        doc_ids, docs, tokens = [], [], 0

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(_PIECES))], _PIECES)

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = np.append(byte_level_ids(path, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                doc_ids.append(doc_id)
                docs.append(ids)
                tokens += len(ids)
                if len(docs) == SHARD_DOCS or tokens >= SHARD_TOKENS:
                    yield batch(packer.pack(doc_ids, docs))
                    doc_ids, docs, tokens = [], [], 0
        if docs:
            yield batch(packer.pack(doc_ids, docs))
        yield batch(packer.finish())

    return run


def packed(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its byte-level ids and ``end_id``; a null or empty text is ``end_id`` alone. Every id
    lies in exactly one piece, and pieces fill each sequence from offset 0 without gaps. Repeated rows
    are packed as often as they occur; a null id is carried along. An empty table gives no pieces.
    """
    return in_arrow(keyed(docs, id_col, text_col), _pack(tokenizer_path, window, end_id), ", ".join(f"{c} long" for c in _PIECES))
