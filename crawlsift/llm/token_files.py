"""Token-id files compressed with a static range asymmetric numeral system (rANS).

One frequency table, counted over the whole corpus, serves every block. A block holds whole documents
and is independent of the others: up to 1,024 interleaved lanes are coded in step, checkpoints keep the
lanes' states so that a reader can start in the middle, and a checksum covers all of it. Blocks are rows
of a Parquet table with binary columns, so Spark's writer commits them and any store can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.llm.steps import discard, in_arrow, keyed, stored
from crawlsift.llm.vocabulary import word_end_encoder

SCALE_BITS = 20
LANES = 1024
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_BLOCK = "part int, before long, doc_ids binary, missing binary, lengths binary, n_tokens long, lanes int, states binary, word_counts binary, words binary, checksum long"


class DamagedBlock(ValueError):
    """Raised when a block doesn't match its checksum."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE_BITS, each at least 1, so that any id can be coded."""
    spare = (1 << SCALE_BITS) - len(counts)
    frequency = 1 + (counts.astype(np.float64) / max(counts.sum(), 1) * spare).astype(np.int64)
    frequency[np.argmax(frequency)] += (1 << SCALE_BITS) - frequency.sum()
    return frequency.astype(np.uint64)


def encode_block(ids: np.ndarray, frequency: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(lanes, states at each checkpoint, 32-bit words before each checkpoint, words) for the ids."""
    below = np.cumsum(frequency) - frequency
    lanes = max(1, min(LANES, len(ids) // 64))
    state = np.full(lanes, _LOW, np.uint64)
    steps = -(-len(ids) // lanes)
    pieces, states, counts, written = [], [], [], 0
    for step in range(steps - 1, -1, -1):
        now = ids[step * lanes : (step + 1) * lanes]
        f, x = frequency[now], state[: len(now)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        if full.any():
            pieces.append(x[full].astype("<u4"))
            written += len(pieces[-1])
            x = np.where(full, x >> np.uint64(32), x)
        quotient, rest = np.divmod(x, f)
        state[: len(now)] = (quotient << np.uint64(SCALE_BITS)) + rest + below[now]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            counts.append(written)
    words = np.concatenate(pieces[::-1]) if pieces else np.zeros(0, "<u4")
    return lanes, np.array(states[::-1], np.uint64).reshape(-1, lanes), written - np.array(counts[::-1], np.int64), words


def decode_block(n: int, lanes: int, states: np.ndarray, before: np.ndarray, words: np.ndarray, frequency: np.ndarray, symbol: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """The block's ids from the given checkpoint on; ``symbol`` has the id of every slot."""
    below = np.cumsum(frequency) - frequency
    out = np.empty(n, np.int64)
    steps = range(checkpoint * CHECKPOINT_STEPS, -(-n // lanes))
    if not len(steps):
        return out[:0]
    state, at = states[checkpoint].copy(), int(before[checkpoint])
    for step in steps:
        x = state[: min(lanes, n - step * lanes)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        now = symbol[slot]
        out[step * lanes : step * lanes + len(x)] = now
        x = frequency[now] * (x >> np.uint64(SCALE_BITS)) + slot - below[now]
        need = np.flatnonzero(x < _LOW)
        x[need] = x[need] << np.uint64(32) | words[at : at + len(need)]
        at += len(need)
        state[: len(x)] = x
    return out[steps.start * lanes :]


def _tokens(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_end_encoder(path)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = encoder([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([i + end for i in ids], pa.binary())], ["doc_id", "ids"])

    return run


def _counts(dtype: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_py(), dtype), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return run


def _blocks(dtype: str, frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal doc_ids, texts, held, before
            lengths = np.array([len(t) for t in texts], np.int64)
            ids = np.concatenate(texts).astype(np.int64)
            lanes, states, counts, words = encode_block(ids, frequency)
            missing = np.array([d is None for d in doc_ids], np.uint8).tobytes()
            known = np.array([d or 0 for d in doc_ids], np.int64).tobytes()
            parts = [known, missing, lengths.tobytes(), states.tobytes(), counts.tobytes(), words.tobytes()]
            checksum = zlib.crc32(b"".join(parts))
            row = [part, before, *parts[:3], len(ids), lanes, *parts[3:], checksum]
            types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
            before += len(ids)
            doc_ids, texts, held = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [c.split()[0] for c in _BLOCK.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(ids, dtype)
                if held and held + len(ids) > BLOCK_TOKENS:
                    yield block()
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids)
        if doc_ids:
            yield block()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1) -> None:
    """Write every document's ids and ``end_id`` under ``folder``, in ascending id order (rows without an id last).

    Null texts are empty. Rows that share an id are written next to each other. ``folder`` gets the
    tables ``blocks`` and ``frequencies``; an empty input writes both without documents.
    """
    spark = docs.sparkSession
    encoder = word_end_encoder(tokenizer_path)
    dtype, size = encoder.dtype.str, encoder.size
    tokens = stored(in_arrow(keyed(docs, id_col, text_col), _tokens(tokenizer_path, end_id), "doc_id long, ids binary"), "token-ids")
    counts = np.zeros(size, np.int64)  # bounded by the vocabulary
    for row in in_arrow(tokens.select("ids"), _counts(dtype, size), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["id"]] = row["n"]
    frequency = scaled_frequencies(counts)
    spark.createDataFrame([(frequency.astype("<u4").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{folder}/frequencies")
    order = [F.col("doc_id").asc_nulls_last(), F.col("ids")]
    ordered = tokens.repartitionByRange(order[0]).sortWithinPartitions(*order)
    in_arrow(ordered, _blocks(dtype, frequency), _BLOCK).write.parquet(f"{folder}/blocks")
    discard(tokens)


def _decoded(frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.repeat(np.arange(len(frequency)), frequency.astype(np.int64))
        for batch in batches:
            for b in batch.to_pylist():
                parts = [b[c] for c in ("doc_ids", "missing", "lengths", "states", "word_counts", "words")]
                if zlib.crc32(b"".join(parts)) != b["checksum"]:
                    raise DamagedBlock(f"part {b['part']}, tokens from {b['before']}")
                doc_ids, missing, lengths, states, counts, words = (np.frombuffer(p, t) for p, t in zip(parts, ("<i8", "u1", "<i8", "<u8", "<i8", "<u4")))
                ids = decode_block(b["n_tokens"], b["lanes"], states.reshape(-1, b["lanes"]), counts, words, frequency, symbol).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(lengths), b["part"], np.int32)),
                        pa.array(doc_ids, mask=missing.astype(bool)),
                        pa.array(b["before"] + ends - lengths),
                        pa.array(lengths),
                        pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian 32-bit).

    Raises ``DamagedBlock`` where a block doesn't match its checksum.
    """
    frequency = np.frombuffer(bytes(spark.read.parquet(f"{folder}/frequencies").first()["frequencies"]), "<u4").astype(np.uint64)
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per partition written
    first = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    rows = in_arrow(blocks, _decoded(frequency), "part int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(first), "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids")
