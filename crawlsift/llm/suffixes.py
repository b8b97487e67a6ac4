"""Repeated byte strings by sorting suffixes, deep and shallow.

Suffixes are sampled by content: of the ``GRAM``-byte strings in every window of ``width`` bytes, the one
with the smallest hash is the window's anchor, so equal windows have equal anchors at the same place.
Anchors whose surroundings stand alone in the corpus are dropped, and surroundings that came before in
full need no sorting. For the rest, the texts right and left of the anchors are sorted like suffixes
(Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm", 2004): multikey
quicksort to a shallow depth, and blind tries for the groups that still share a long common prefix.
Common-prefix lengths on both sides then tell which windows agree, byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlsift.llm.chunks import answered, bucket_count, by_bucket, chunked, packed, texts_of, unpacked
from crawlsift.llm.steps import discard, in_arrow, stored, tidy
from crawlsift.llm.words import Texts, mix, powers

GRAM = 32
SHALLOW_BYTES = 16
_BASE = 0xA0761D6478BD642F
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ANCHORS = "bucket int, chunk long, n int, keys binary, around binary, places binary"
_ANSWER = "chunk long, whole binary, open binary, rows binary, shared binary"
_SIDES = "bucket int, chunk long, n int, keys binary, places binary, nearest binary, farthest binary, right binary, left binary"


class BlindTrie:
    """Orders strings of one length. Inner nodes know only a depth and the bytes that branch there."""

    def __init__(self, text: list[bytes]):
        self.text = text
        self.root: list | int | None = None
        self.equal: dict[int, list[int]] = {}

    def add(self, i: int) -> None:
        s = self.text[i]
        if self.root is None:
            self.root, self.equal[i] = i, [i]
            return
        node = self.root
        while isinstance(node, list):  # blind: bytes between the branches aren't looked at
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
            node = node[0] if isinstance(node, tuple) else node
        other = self.text[node]
        difference = int.from_bytes(s) ^ int.from_bytes(other)
        if not difference:
            self.equal[node].append(i)
            return
        depth = len(s) - (difference.bit_length() + 7) // 8
        self.equal[i] = [i]
        above, node = None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][s[node[0]]][0]
        if isinstance(node, list) and node[0] == depth:
            node[1][s[depth]] = (i,)
            return
        branch = [depth, {s[depth]: (i,), other[depth]: (node,)}]
        if above is None:
            self.root = branch
        else:
            above[1][s[above[0]]] = (branch,)

    def order(self) -> list[int]:
        out, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, list):
                todo.extend(node[1][b][0] for b in sorted(node[1], reverse=True))
            else:
                out.extend(self.equal[node])
        return out


def deep_shallow_order(groups: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The order of the rows of ``text`` (fixed-length strings) within each group."""
    rank = np.unique(groups, return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    letters = np.ascontiguousarray(text[:, :SHALLOW_BYTES]).view(">u8").astype(np.uint64)
    for depth in range(letters.shape[1]):  # eight bytes are one letter; only tied rows are sorted again
        tied = _tied(rank[order])
        if not tied.any():
            return order
        rows = order[tied]
        order[tied] = rows[np.lexsort((letters[rows, depth], rank[rows]))]
        new = np.r_[True, (rank[order][1:] != rank[order][:-1]) | (letters[order, depth][1:] != letters[order, depth][:-1])]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
    starts = np.flatnonzero(np.r_[True, rank[order][1:] != rank[order][:-1]])
    ends = np.r_[starts[1:], len(order)]
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
        rows = order[start:end]
        trie = BlindTrie([r.tobytes() for r in text[rows]])
        for i in range(end - start):
            trie.add(i)
        order[start:end] = rows[trie.order()]
    return order


def _tied(rank: np.ndarray) -> np.ndarray:
    same = rank[1:] == rank[:-1]
    return np.r_[same, False] | np.r_[False, same]


def common_prefixes(groups: np.ndarray, text: np.ndarray, length: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row in order, how many bytes it shares with the one before; -1 across groups."""
    shared = np.full(len(order), -1, np.int64)
    for at in range(1, len(order), 1 << 18):
        one, two = order[at - 1 : at - 1 + (1 << 18)], order[at : at + (1 << 18)]
        one = one[: len(two)]
        differ = text[one] != text[two]
        depth = np.where(differ.any(1), differ.argmax(1), text.shape[1])
        shared[at : at + len(two)] = np.where(groups[one] == groups[two], np.minimum(depth, np.minimum(length[one], length[two])), -1)
    return shared


@dataclass
class Anchors:
    """Anchors of a chunk with the first and last window that each stands for."""

    places: np.ndarray
    first: np.ndarray
    last: np.ndarray
    keys: np.ndarray
    around: np.ndarray


def anchors_of(texts: Texts, width: int) -> Anchors:
    data, n = texts.data, len(texts.data)
    if n < width:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=total[1:])
    undo = powers(_BASE_INVERSE, n + 1)
    grams = mix((total[GRAM:] - total[:-GRAM]) * undo[: n - GRAM + 1])
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, done = width - GRAM + 1, 1
    while 2 * done <= span:
        lowest = np.minimum(lowest[:-done], lowest[done:])
        done *= 2
    if done < span:
        lowest = np.minimum(lowest[: len(lowest) - (span - done)], lowest[span - done :])
    end = np.repeat(texts.bounds[1:], np.diff(texts.bounds))[: n - width + 1]
    windows = np.flatnonzero(np.arange(n - width + 1) + width <= end)
    anchor = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1])]) if len(anchor) else np.zeros(0, np.int64)
    places, first = anchor[new], windows[new]
    last = windows[np.r_[new[1:], len(windows)] - 1] if len(new) else first
    around = mix((total[last + width] - total[first]) * undo[first]) ^ mix((places - first).astype(np.uint64) << np.uint64(20) | (last - first).astype(np.uint64))
    return Anchors(places, first, last, grams[places], around)


def _first_in_chunk(a: Anchors) -> np.ndarray:
    """Anchors whose surroundings didn't come before in the chunk."""
    return np.sort(np.unique(a.around, return_index=True)[1])


def _send(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in zip(batch.column(0).to_pylist(), batch.column(2)):
                a = anchors_of(texts_of(texts.values), width)
                new = _first_in_chunk(a)
                keys = a.keys[new]
                rows = [(b, chunk, len(i), packed(keys[i], 5), packed(a.around[new[i]]), packed(new[i].astype(np.uint32))) for b, i in by_bucket(keys, buckets)]
                types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], [c.split()[0] for c in _ANCHORS.split(", ")])

    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[list[dict], np.ndarray]:
    """A bucket's messages in corpus order, and where each one's entries end."""
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: (r["chunk"], r["bucket"]))
    return rows, np.cumsum([r["n"] for r in rows])


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tells each anchor whether its surroundings came before in full, or stand among others to compare."""
    rows, ends = _gathered(batches)
    if not rows:
        return
    key = np.concatenate([unpacked(r["keys"], r["n"], np.uint64) ^ mix(np.array([r["bucket"]], np.uint64)) for r in rows])
    around = np.concatenate([unpacked(r["around"], r["n"], np.uint64) for r in rows])
    order = np.lexsort((around, key))  # stable: equal surroundings stay in corpus order
    new_key = np.r_[True, key[order][1:] != key[order][:-1]]
    new = new_key | np.r_[True, around[order][1:] != around[order][:-1]]
    group = np.cumsum(new_key) - 1
    several = np.bincount(group, new)[group] > 1
    whole, open_ = np.empty(len(key), bool), np.empty(len(key), bool)
    whole[order], open_[order] = ~new, new & several
    yield _answer(rows, ends, lambda r, mine: [unpacked(r["places"], r["n"], np.uint32)[w[mine]].tobytes() for w in (whole, open_)] + [b"", b""])


def _answer(rows: list[dict], ends: np.ndarray, make) -> pa.RecordBatch:
    answers = [(r["chunk"], *make(r, slice(end - r["n"], end))) for r, end in zip(rows, ends)]
    answers = [a for a in answers if any(a[1:])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*answers) if answers else [[]] * 5, [pa.int64()] + [pa.binary()] * 4)], [c.split()[0] for c in _ANSWER.split(", ")])


def _numbers(answer: pa.Scalar, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(a[name] for a in answer.as_py() or []), np.uint32).astype(np.int64)


def _strings(data: np.ndarray, start: np.ndarray, length: np.ndarray, size: int, step: int) -> np.ndarray:
    """Rows of ``size`` bytes read from ``start`` forwards or backwards, with zeros past each length."""
    at = np.arange(size)
    text = data[np.clip(start[:, None] + step * at, 0, len(data) - 1)]
    text[at >= length[:, None]] = 0
    return text


def _send_sides(width: int, buckets: int):
    """The texts right and left of each open anchor, as far as its windows reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts, answer in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                asked = np.sort(_numbers(answer, "open"))
                if not len(asked):
                    continue
                whole = texts_of(texts.values)
                a = anchors_of(whole, width)
                rows = []
                for b, i in by_bucket(a.keys[asked], buckets):
                    i = asked[i]
                    nearest, farthest = a.places[i] - a.last[i], a.places[i] - a.first[i]
                    right = _strings(whole.data, a.places[i], width - nearest, width, 1)
                    left = _strings(whole.data, a.places[i] - 1, farthest, width - GRAM, -1)
                    keep_right, keep_left = np.arange(width) < (width - nearest)[:, None], np.arange(width - GRAM) < farthest[:, None]
                    rows.append((b, chunk, len(i), packed(a.keys[i]), packed(i.astype(np.uint32)), nearest.astype(np.uint8).tobytes(), farthest.astype(np.uint8).tobytes(), right[keep_right].tobytes(), left[keep_left].tobytes()))
                types = [pa.int32(), pa.int64(), pa.int32()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 9, types)], [c.split()[0] for c in _SIDES.split(", ")])

    return run


def _compare(width: int):
    """For each open anchor, which of its windows came before."""

    def unfolded(rows: list[dict], name: str, length: np.ndarray, size: int) -> np.ndarray:
        text = np.zeros((len(length), size), np.uint8)
        text[np.arange(size) < length[:, None]] = np.frombuffer(b"".join(r[name] for r in rows), np.uint8)
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ends = _gathered(batches)
        if not rows:
            return
        key = np.concatenate([unpacked(r["keys"], r["n"], np.uint64) for r in rows])
        nearest, farthest = (np.frombuffer(b"".join(r[c] for r in rows), np.uint8).astype(np.int64) for c in ("nearest", "farthest"))
        classes = []
        for name, length, size in (("right", width - nearest, width), ("left", farthest, width - GRAM)):
            text = unfolded(rows, name, length, size)
            order = deep_shallow_order(key, text)
            classes.append((order, common_prefixes(key, text, length, order)))
        del text
        came_before = np.zeros((len(key), width - GRAM + 1), bool)
        side = np.empty(len(key), np.int64)
        for before in range(width - GRAM + 1):  # bytes of the window that lie before the anchor
            own = np.flatnonzero((nearest <= before) & (before <= farthest))
            together = np.zeros(len(own), np.int64)
            for (order, shared), depth in zip(classes, (width - before, before)):
                side[order] = np.cumsum(shared < depth)
                together = together * (len(key) + 1) + side[own]
            again = np.ones(len(own), bool)
            again[np.unique(together, return_index=True)[1]] = False
            came_before[own, before] = again
        some = came_before.any(1)

        def make(r: dict, mine: slice) -> list[bytes]:
            places = unpacked(r["places"], r["n"], np.uint32)[some[mine]]
            return [b"", b"", places.tobytes(), np.packbits(came_before[mine][some[mine]], axis=1).tobytes()]

        yield _answer(rows, ends, make)

    return run


def _removed(width: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, answer in zip(batch.column(1), batch.column(2), batch.column(3)):
                whole = texts_of(texts.values)
                a, n = anchors_of(whole, width), len(whole.data)
                windows = np.zeros(n + 1, np.int64)
                before = np.ones(len(a.places), bool)
                before[_first_in_chunk(a)] = False
                before[_numbers(answer, "whole")] = True
                np.add.at(windows, a.first[before], 1)
                np.subtract.at(windows, a.last[before] + 1, 1)
                again = np.cumsum(windows)[:n] > 0
                rows = _numbers(answer, "rows")
                if len(rows):
                    size = width - GRAM + 1
                    shared = np.frombuffer(b"".join(x["shared"] for x in answer.as_py()), np.uint8).reshape(len(rows), -1)
                    row, distance = np.nonzero(np.unpackbits(shared, axis=1)[:, :size])
                    again[a.places[rows[row]] - distance] = True
                cover = np.zeros(n + width + 1, np.int64)
                starts = np.flatnonzero(again)
                cover[starts] += 1
                cover[starts + width] -= 1
                gone = np.cumsum(cover)[:n] > 0
                removed, spans, kept = [], [], []
                for start, end in zip(whole.bounds[:-1], whole.bounds[1:]):
                    mine = gone[start:end]
                    removed.append(int(mine.sum()))
                    spans.append(int(np.count_nonzero(mine[1:] & ~mine[:-1]) + (len(mine) > 0 and mine[0])))
                    kept.append(whole.data[start:end][~mine].tobytes())
                columns = {
                    "doc_id": ids.values, "n_bytes": pa.array(np.diff(whole.bounds)), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                    "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                }
                if with_text:
                    columns["kept"] = pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100, with_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked for, the kept bytes.

    A byte goes if it lies in a string of ``width`` bytes that also starts earlier: in a document with a
    smaller id, or earlier in its own. ``n_spans`` counts the maximal removed runs. Kept bytes may cut a
    character in two. Null texts are empty; rows that share an id are separate documents in some fixed
    order, and rows without an id come last. ``width`` is at least 33 and at most 255.
    """
    chunks = chunked(docs, id_col, text_col, ordered=True)
    buckets = bucket_count(docs)
    first = stored(in_arrow(in_arrow(chunks, _send(width, buckets), _ANCHORS).repartition(buckets, "bucket"), _sort_out, _ANSWER), "suffix-anchors")
    second = stored(
        in_arrow(in_arrow(answered(chunks, first.filter("length(open) > 0")), _send_sides(width, buckets), _SIDES).repartition(buckets, "bucket"), _compare(width), _ANSWER),
        "suffix-windows",
    )
    answers = stored(first.union(second), "suffix-answers")
    for table in (first, second):
        discard(table)
    tidy(docs.sparkSession)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    return in_arrow(answered(chunks, answers), _removed(width, with_text), schema)
