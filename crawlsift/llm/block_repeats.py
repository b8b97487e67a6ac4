"""Repeated passages by fixed-block anchors.

Every document is cut into blocks of words that don't overlap, and these are indexed. Every rolling
window of a block's length then probes the index, so a passage is found at any shift: a repeat of
``width`` words always covers a whole block of either copy. Around each hit, windows of ``width`` words
are compared over the corpus, and those that stand twice join up to maximal exact repeats. Windows count
as equal if two independent hashes of all their words are, 128 bits together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlsift.llm.chunks import answered, bucket_count, by_bucket, chunked, once, packed, texts_of, unpacked
from crawlsift.llm.steps import discard, in_arrow, stored, tidy
from crawlsift.llm.words import Words, mix, powers, words_of

_CHUNK_BYTES = 1 << 18  # rows of half a megabyte and more fragment a Java heap
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SENT = "bucket int, chunk long, n int, keys binary, checks binary, places binary, flags binary"
_ANSWER = "chunk long, bucket int, places binary"


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of every window of ``width`` words that lies in one document."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(_BASE, n), out=total[1:])
    hashes = mix((total[width:] - total[:-width]) * powers(_BASE_INVERSE, n)[: n - width + 1])
    end = np.repeat(words.first[1:], np.diff(words.first))
    places = np.flatnonzero(np.arange(n - width + 1) + width <= end[: n - width + 1])
    return places, hashes[places]


def _messages(chunk: int, keys: np.ndarray, flags: np.ndarray, buckets: int, places: np.ndarray | None = None, checks: np.ndarray | None = None) -> pa.RecordBatch:
    """What a chunk sends to each bucket. Without ``places`` the answer counts the keys sent; without ``checks``, short keys will do."""
    more = lambda values, i: b"" if values is None else packed(values[i])
    rows = [
        (b, chunk, len(i), packed(keys[i], 4 if checks is None else 8), more(checks, i), more(places, i), np.packbits(flags[i], axis=None).tobytes())
        for b, i in by_bucket(keys, buckets)
    ]
    types = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], ["bucket", "chunk", "n", "keys", "checks", "places", "flags"])


def _probes(block: int, buckets: int):
    """Each distinct window of a block's length, flagged: stands twice here, is an indexed block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in zip(batch.column(0).to_pylist(), batch.column(2)):
                words = words_of(texts_of(texts.values))
                places, hashes = window_hashes(words, block)
                start = np.repeat(words.first[:-1], np.diff(words.first))
                index = np.unique(hashes[(places - start[places]) % block == 0])
                keys, _, again = once(hashes)
                yield _messages(chunk, keys, np.stack([again, np.isin(keys, index, assume_unique=True)], 1), buckets)

    return run


def _repeated(indexed: bool):
    """Answers which keys stand twice and, with ``indexed``, are that of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, keys, flags = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                key = unpacked(row["keys"], row["n"], np.uint64) ^ mix(np.array([row["bucket"]], np.uint64))
                keys.append(np.stack([key, unpacked(row["checks"], row["n"], np.uint64)]) if row["checks"] else key[None])
                flags.append(np.unpackbits(np.frombuffer(row["flags"], np.uint8))[: 2 * row["n"]].reshape(-1, 2).astype(bool))
                sent.append((row["chunk"], row["bucket"], row["n"], row["places"]))
        if not sent:
            return
        key, flag = np.concatenate(keys, axis=1), np.concatenate(flags)
        del keys, flags
        order = np.lexsort(key) if len(key) > 1 else np.argsort(key[0])
        new = np.flatnonzero(np.r_[True, (key[:, order[1:]] != key[:, order[:-1]]).any(0)])
        size = np.diff(np.r_[new, len(order)])
        twice = (size > 1) | np.logical_or.reduceat(flag[order, 0], new)
        if indexed:
            twice &= np.logical_or.reduceat(flag[order, 1], new)
        hit = np.empty(len(order), bool)
        hit[order] = np.repeat(twice, size)
        rows, end = [], 0
        for chunk, bucket, n, places in sent:
            mine, end = np.flatnonzero(hit[end : end + n]).astype(np.uint32), end + n
            if len(mine):
                rows.append((chunk, bucket, (unpacked(places, n, np.uint32)[mine] if places else mine).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int32(), pa.binary()))], ["chunk", "bucket", "places"])

    return run


def _places(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(b"".join(a["places"] for a in value.as_py() or []), np.uint32).astype(np.int64)


def _hit_hashes(hashes: np.ndarray, answers: pa.Scalar, buckets: int) -> np.ndarray:
    """The window hashes that the answers count out, in the order in which they were sent."""
    keys = np.unique(hashes)
    of_bucket = dict(by_bucket(keys, buckets))
    return np.concatenate([keys[of_bucket[a["bucket"]][np.frombuffer(a["places"], np.uint32)]] for a in answers.as_py()])


def _extensions(block: int, width: int, buckets: int):
    """The windows of full width that hold a hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts, answer in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if not answer.is_valid:
                    continue
                whole = texts_of(texts.values)
                words = words_of(whole)
                places, hashes = window_hashes(words, block)
                before = np.zeros(len(words.hashes) + width + 1, np.int64)
                before[places[np.isin(hashes, _hit_hashes(hashes, answer, buckets))] + 1] = 1
                before = np.cumsum(before)
                wide, hashes = window_hashes(words, width)
                near = before[wide + width - block + 1] > before[wide]
                keys, first, again = once(hashes[near])
                checks = window_hashes(words_of(whole, seed=1), width)[1][near][first]
                yield _messages(chunk, keys, np.stack([again, again], 1), buckets, wide[near][first].astype(np.uint32), checks)

    return run


def _kept(width: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, answer in zip(batch.column(1), batch.column(2), batch.column(3)):
                whole = texts_of(texts.values)
                words, repeats = words_of(whole), _places(answer)
                gone = np.zeros(len(words.hashes) + 1, np.int64)
                if len(repeats):
                    places, hashes = window_hashes(words, width)
                    places = places[np.isin(hashes, hashes[np.searchsorted(places, repeats)])]
                    gone[places] += 1
                    np.subtract.at(gone, places + width, 1)
                gone = np.cumsum(gone)[:-1] > 0
                data, starts, ends = whole.data.tobytes(), words.starts.tolist(), words.ends.tolist()
                removed, texts_kept = [], []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    stay = (np.flatnonzero(~gone[a:b]) + a).tolist()
                    removed.append(b - a - len(stay))
                    texts_kept.append(b" ".join([data[starts[i] : ends[i]] for i in stay]))
                columns = {
                    "doc_id": ids.values, "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed, pa.int64()),
                    "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts_kept], pa.string()),
                }
                if with_text:
                    columns["kept_text"] = pa.array([t.decode() for t in texts_kept], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35, with_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and, if asked for, kept_text.

    A word goes if it lies in ``width`` consecutive words of its document that also start anywhere else,
    the same document included; kept words are joined by single spaces. Null texts have no words. Rows
    with a repeated or null id are documents of their own, so a repeated row of ``width`` words loses them.
    """
    block = (width + 1) // 2
    chunks = chunked(docs, id_col, text_col, ordered=False, chunk_bytes=_CHUNK_BYTES)
    buckets = bucket_count(docs)
    hits = stored(in_arrow(in_arrow(chunks, _probes(block, buckets), _SENT).repartition(buckets, "bucket"), _repeated(True), _ANSWER), "block-hits")
    repeats = stored(
        in_arrow(in_arrow(answered(chunks, hits), _extensions(block, width, buckets), _SENT).repartition(buckets, "bucket"), _repeated(False), _ANSWER), "block-repeats"
    )
    discard(hits)
    tidy(docs.sparkSession)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", kept_text string" if with_text else "")
    return in_arrow(answered(chunks, repeats), _kept(width, with_text), schema)
