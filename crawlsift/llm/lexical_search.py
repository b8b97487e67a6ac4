"""The documents that match each item best by their words.

Documents are reduced to the terms that any item asks for. Each task lays its documents into a tree: with
the most frequent terms first, documents that begin with the same terms share a path. A node knows, for
the documents below it, the most often that each term occurs in one of them and the smallest length
measure. Together they bound every score below the node, so a depth-first search leaves out whatever
can't reach an item's ten best documents so far.

Items come in blocks of a bounded number of terms, and each block takes one pass over the documents. The
best documents of every task are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.llm.steps import in_arrow, keyed, stored
from crawlsift.session import keep, temporary_tables

BLOCK_TERMS = 1 << 15
TREE_CELLS = 1 << 24
_LEAF = 32
_VECTORS = "doc_id long, n_terms long, terms binary, counts binary, totals array<long>"
_FOUND = "item_no int, item_id long, doc_id long, score long"
# ASCII letters and digits and all bytes of other characters belong to terms; A-Z count as a-z
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Item:
    item_id: int | None
    terms: set[bytes]


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_terms: int) -> Iterator[list[Item]]:
    """The items in blocks of about ``block_terms`` different terms; rows with the same id are one item."""
    block, seen = [], set()
    for item_id, rows in groupby(keyed(items, id_col, text_col).orderBy("doc_id").toLocalIterator(), lambda r: r.doc_id):
        item = Item(item_id, {t for row in rows for t in terms_of((row.text or "").encode())})
        if block and len(seen | item.terms) > block_terms:
            yield block
            block, seen = [], set()
        block.append(item)
        seen |= item.terms
    if block:
        yield block


def _restricted(vocabulary: dict[bytes, int]):
    """Each document's asked-for terms and how often it has them; then one row with the task's totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                terms = terms_of(text.as_py() or b"")
                if terms:
                    counts = Counter(map(vocabulary.get, terms))
                    counts.pop(None, None)
                    numbers = np.fromiter(counts.keys(), np.int32, len(counts))
                    totals[numbers] += 1
                    totals[-2:] += 1, len(terms)
                    if counts:
                        rows.append((doc_id, len(terms), numbers.tobytes(), np.fromiter(counts.values(), np.int32, len(counts)).tobytes()))
            yield _vectors(*(zip(*rows) if rows else [[]] * 4), [None] * len(rows))
        yield _vectors([None], [None], [None], [None], [totals])

    return run


def _vectors(doc_id, n_terms, terms, counts, totals) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((doc_id, n_terms, terms, counts, totals), types)], ["doc_id", "n_terms", "terms", "counts", "totals"])


def scores(weights: np.ndarray, counts: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """Scores of rows of term counts; they grow with the counts and fall with the length measure."""
    counts = counts.astype(np.int64)
    return (weights * (1_000_000_000 * counts // (1000 * counts + 8 * measure[:, None]))).sum(1)


@dataclass
class Node:
    """Documents ``start`` to ``end``; ``most`` and ``least`` have a row of bounds for each child."""

    start: int
    end: int
    children: list[Node] = field(default_factory=list)
    most: np.ndarray | None = None
    least: np.ndarray | None = None


class DocumentTree:
    """Documents in the order of their paths. Columns of ``counts`` are terms, the most frequent first."""

    def __init__(self, doc_ids: np.ndarray, measure: np.ndarray, counts: np.ndarray):
        paths = [np.flatnonzero(row).astype(">u4").tobytes() for row in counts]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.doc_ids, self.measure, self.counts = doc_ids[order], measure[order], counts[order]
        self.paths = [paths[i] for i in order]
        self.root = Node(0, len(order))
        growing = [self.root]
        inner = []
        while growing:
            node = growing.pop()
            node.children = self._split(node)
            if node.children:
                inner.append(node)
                growing += node.children
        for node in reversed(inner):  # children before their parents
            node.most = np.stack([self._most(child) for child in node.children])
            node.least = np.minimum.reduceat(self.measure[: node.end], [child.start for child in node.children])
        del self.paths

    def _split(self, node: Node) -> list[Node]:
        """One child for each term that follows the node's common path; few neighbouring documents share one."""
        if node.end - node.start <= _LEAF:
            return []
        shared = len(commonprefix([self.paths[node.start], self.paths[node.end - 1]])) // 4 * 4
        following = [path[shared : shared + 4] for path in self.paths[node.start : node.end]]
        starts, at = [], node.start
        for _, same in groupby(following):
            n = sum(1 for _ in same)
            if not starts or at + n - starts[-1] > _LEAF:
                starts.append(at)
            at += n
        return [Node(a, b) for a, b in zip(starts, [*starts[1:], node.end])] if len(starts) > 1 else []

    def _most(self, node: Node) -> np.ndarray:
        return node.most.max(0) if node.children else self.counts[node.start : node.end].max(0)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Adds this tree's documents to an item's best ones."""
        waiting = [(best.least, self.root)]
        while waiting:
            bound, node = waiting.pop()
            if bound < best.least:
                continue
            if node.children:
                bounds = scores(weights, node.most[:, terms], node.least)
                waiting += [(bounds[i], node.children[i]) for i in np.argsort(bounds, kind="stable") if bounds[i] >= best.least]
            else:
                here = slice(node.start, node.end)
                best.add(scores(weights, self.counts[here, terms], self.measure[here]), self.doc_ids[here])


class Best:
    """An item's best documents so far: the highest scores, equal ones by ascending id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.score, self.doc_id = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, score: np.ndarray, doc_id: np.ndarray) -> None:
        enough = score >= self.least
        if enough.any():
            score, doc_id = np.append(self.score, score[enough]), np.append(self.doc_id, doc_id[enough])
            order = np.lexsort([doc_id, -score])[: self.top]
            self.score, self.doc_id = score[order], doc_id[order]
            if len(order) == self.top:
                self.least = int(self.score[-1])


_NO_ID = np.iinfo(np.int64).max


def _searched(items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, place: np.ndarray, n_docs: int, n_terms: int, top: int):
    """Each item's best documents among those of the task. ``place`` is each term's column in a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in items]
        columns = len(place)
        size = max(1, TREE_CELLS // columns)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                terms, counts = [[np.frombuffer(v.as_py(), np.int32) for v in part.column(c)] for c in ("terms", "counts")]
                table = np.zeros((part.num_rows, columns), np.int32)
                table[np.repeat(np.arange(len(terms)), [len(t) for t in terms]), place[np.concatenate(terms)]] = np.concatenate(counts)
                measure = [10 + 90 * n * n_docs // n_terms for n in part.column("n_terms").to_pylist()]
                tree = DocumentTree(part.column("doc_id").fill_null(_NO_ID).to_numpy(), np.array(measure, np.int64), table)
                for (_, wanted), found in zip(items, best):
                    tree.search(place[wanted], weights[wanted], found)
        for number, ((item_id, _), found) in enumerate(zip(items, best)):
            n = len(found.score)
            ids = pa.array(found.doc_id, pa.int64(), mask=found.doc_id == _NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([number] * n, pa.int32()), pa.array([item_id] * n, pa.int64()), ids, pa.array(found.score)], ["item_no", "item_id", "doc_id", "score"])

    return run


def _best_of_block(docs: DataFrame, block: list[Item], top: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*[item.terms for item in block])))}
    vectors = stored(in_arrow(docs, _restricted(vocabulary), _VECTORS), "term-vectors")
    summed = vectors.filter("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for place, total in summed:
        totals[place] = total
    *spread, n_docs, n_terms = totals.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in spread], np.int64)
    place = np.empty(len(spread), np.int64)
    place[np.argsort([-df for df in spread], kind="stable")] = np.arange(len(spread))
    items = [(item.item_id, np.array(sorted(vocabulary[t] for t in item.terms), np.int64)) for item in block]
    found = in_arrow(vectors.filter("totals is null").drop("totals"), _searched(items, weights, place, n_docs, n_terms, top), _FOUND)
    rank = F.row_number().over(Window.partitionBy("item_no").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it; a document scores more the more often it has an
    item's terms and the shorter it is. Equal scores go by ascending id, a null id last. Null and empty
    texts have no terms and are never found. Repeated documents are each ranked; items that share an id
    (null included) are one item with the terms of all. An empty table on either side gives no rows.
    """
    docs = keyed(docs, id_col, text_col)
    ranked = []
    for block in item_blocks(items, item_id_col, item_text_col, block_terms):
        if any(item.terms for item in block):
            with temporary_tables():
                ranked.append(keep(stored(_best_of_block(docs, block, top), "best-documents")))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in ranked:
        result = result.union(part) if len(ranked) > 1 else part
    return result
