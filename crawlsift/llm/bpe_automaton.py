"""Byte-pair encoding as an automaton over token labels.

The automaton accepts exactly the label sequences that applying the merges in order can produce. It
starts with one state and a loop for each byte, and every merge (a, b) -> c adds a gadget (Berglund,
Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024):

* wherever an arc a leads in, a new arc c leads to a new state that copies the arcs leaving b's state;
* the state behind a loses its arc b, since that pair is merged from now on.

A state is thus named by the label that leads to it. All arcs together would take the square of the
vocabulary, so the gadgets are kept as tables (left part, right part, time of the merge), and whether an
arc is there is read off them from the last gadget to the first.

Every start of a word has one accepted path, so the automaton is in one state after each byte. Words are
encoded from left to right without ever going back, all distinct words of some texts in step. Decoding
emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crawlsift.llm.steps import in_arrow, keyed
from crawlsift.llm.vocabulary import BYTE_LEVEL_WORDS, RARE, byte_values, read_model, unknown_letters

KNOWN_WORDS = 400_000  # distinct pieces of text to remember


class Table:
    """A fixed hash table from non-negative integers to integers that looks up whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.bits)), -1, np.int64)
        self.values = np.full(len(self.keys), -1, np.int64)
        left, step = np.arange(len(keys)), 0
        while len(left):
            slot = self._slot(keys[left], step)
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[left[free]]
            placed = self.keys[slot] == keys[left]
            self.values[slot[placed]] = values[left[placed]]
            left, step = left[~placed], step + 1

    def _slot(self, keys: np.ndarray, step: int) -> np.ndarray:
        home = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.bits
        return (home.astype(np.int64) + step) & (len(self.keys) - 1)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values, -1 for those that aren't there."""
        slot = self._slot(keys, 0)
        found = np.where(self.keys[slot] == keys, self.values[slot], -1)
        left = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            at = self.keys[slot[left]]
            hit = at == keys[left]
            found[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (at != -1)]
        return found


class Automaton:
    """The compiled merges of a byte-level vocabulary file."""

    _words = regex.compile(BYTE_LEVEL_WORDS)
    #: A space between other white space: only there does a cut before each space split a run.
    _spaces = regex.compile(r"\s (?:\s|\Z)")

    def __init__(self, path: str):
        model, value = read_model(path), byte_values()
        vocab = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        labels = {i: bytes(value[c] for c in token) for token, i in vocab.items() if token not in special}
        self.label = labels | {i: token.encode() for token, i in special.items()}
        size = max(self.label) + 1
        self.length = np.zeros(size, np.int64)
        self.length[list(labels)] = [len(label) for label in labels.values()]

        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["model"]["merges"]]
        self.left, self.right, self.time = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        for time, (a, b, c) in enumerate(merges):
            self.left[c], self.right[c], self.time[c] = a, b, time
        pairs = np.array(merges, np.int64).reshape(-1, 3)
        self.merged = Table(pairs[:, 0] << 32 | pairs[:, 1], np.arange(len(pairs)))

        steps: dict[tuple[int, int], int] = {}
        label_at = {0: -1}
        for i, label in labels.items():
            node = 0
            for byte in label:
                node = steps.setdefault((node, byte), len(steps) + 1)
                label_at.setdefault(node, -1)
            label_at[node] = i
        self.steps = Table(np.array([n << 8 | b for n, b in steps], np.int64), np.fromiter(steps.values(), np.int64, len(steps)))
        self.label_at = np.fromiter((label_at[n] for n in range(len(label_at))), np.int64, len(label_at))

        #: Per distinct piece of text: its decimal ids joined by commas, and its labels.
        self.ids: dict[str, str] = {}
        self.text: dict[str, bytes] = {}
        for token, i in special.items():
            self.ids[token], self.text[token] = str(i), self.label[i]
        self.special = special
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.unknown = unknown_letters(path)

    def has_arc(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether label b may follow label a, for arrays of both, after all gadgets."""
        result = np.ones(len(a), bool)
        left, before = np.arange(len(a)), np.full(len(a), len(self.time))
        while len(left):
            time = self.merged[a << 32 | b]
            gone = (time >= 0) & (time < before)  # merged before the later of the two could be made
            result[left[gone]] = False
            made_a, made_b = self.time[a], self.time[b]
            on = np.flatnonzero(~gone & ((made_a >= 0) | (made_b >= 0)))
            left, a, b, made_a, made_b = left[on], a[on], b[on], made_a[on], made_b[on]
            a, b = np.where(made_a >= made_b, self.right[a], a), np.where(made_b >= made_a, self.left[b], b)
            before = np.where(made_a >= made_b, made_a, made_b + 1)
        return result

    def paths(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """The labels of all words in one list, and where each word's begin, with the end."""
        data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int64)
        size = np.array([len(w) for w in words])
        ends = np.cumsum(size + 1) - 1
        starts = ends - size
        word_start, word_end = np.repeat(starts, size + 1), np.repeat(ends, size + 1)

        # every label that stands anywhere
        at, node, found = np.flatnonzero(np.arange(len(data)) < word_end), 0, []
        for length in range(int(self.length.max())):
            node = self.steps[node << 8 | data[at + length]]
            on = node >= 0
            at, node = at[on], node[on]
            label = self.label_at[node]
            ready = label >= 0
            found.append((at[ready], label[ready]))
            on = at + length + 1 < word_end[at]
            at, node = at[on], node[on]
            if not len(at):
                break
        at, label = (np.concatenate(part) for part in zip(*found))

        # one state after each byte, for all words in step
        place = at - word_start[at]
        order = np.argsort(place, kind="stable")
        at, label = at[order], label[order]
        state = np.full(len(data), -1)
        cuts = np.searchsorted(place[order], np.arange(size.max() + 1))
        for first, last in zip(cuts[:-1], cuts[1:]):
            now, arc = at[first:last], label[first:last]
            if first:
                on = self.has_arc(state[now], arc)
                now, arc = now[on], arc[on]
            state[now + self.length[arc]] = arc

        on_path, now = np.zeros(len(data), bool), ends[size > 0]
        while len(now):
            on_path[now] = True
            now = now - self.length[state[now]]
            now = now[now > word_start[now]]
        arcs = np.flatnonzero(on_path)
        return state[arcs].tolist(), [0, *np.searchsorted(arcs, ends, "right").tolist()]

    def _learn(self, pieces: set[str]) -> None:
        """Encodes the words of new pieces of text together."""
        mixed = {p: self._words.findall(p) for p in pieces if not (p.isascii() and p.removeprefix(" ").isalpha())}
        words = list(pieces.difference(mixed).union(*mixed.values()))
        if not words:
            return
        arcs, bounds = self.paths([w.encode() for w in words])
        decimals, labels = list(map(str, arcs)), list(map(self.label.__getitem__, arcs))
        self.ids.update(zip(words, [",".join(decimals[a:b]) for a, b in zip(bounds, bounds[1:])]))
        self.text.update(zip(words, [b"".join(labels[a:b]) for a, b in zip(bounds, bounds[1:])]))
        for piece, found in mixed.items():
            self.ids[piece], self.text[piece] = ",".join([self.ids[w] for w in found]), b"".join([self.text[w] for w in found])

    def _pieces(self, text: str) -> list[str]:
        """The text in pieces that end where words end."""
        if self._spaces.search(text):
            return self._words.findall(text)
        first, *rest = text.split(" ")
        return [*([first] if first else []), *[" " + r for r in rest]]

    def encode(self, texts: list[str]) -> list[tuple[str, bytes]]:
        """For each text, its decimal ids joined by commas, and the bytes that they decode to."""
        split: list[list[str] | None] = []
        for text in texts:
            if not text.isascii() and RARE.search(text) and not self.unknown.isdisjoint(text):
                split.append(None)
            elif self._special and self._special.search(text):
                parts = self._special.split(text)
                split.append([piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else self._pieces(part))])
            else:
                split.append(self._pieces(text))
        pieces = set().union(*(s for s in split if s))
        if len(self.ids) > KNOWN_WORDS:
            self.ids, self.text = ({t: known[t] for t in self.special} for known in (self.ids, self.text))
        self._learn(pieces.difference(self.ids))
        out = []
        for text, found in zip(texts, split):
            if found is None:
                ids = self.library.encode(text, add_special_tokens=False).ids
                out.append((",".join(map(str, ids)), b"".join(map(self.label.__getitem__, ids))))
            else:
                out.append((",".join(map(self.ids.__getitem__, found)), b"".join(map(self.text.__getitem__, found))))
        return out


@lru_cache(maxsize=1)
def automaton(path: str) -> Automaton:
    return Automaton(path)


def _round_trips(path: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = automaton(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = compiled.encode([text or "" for text in part.column(1).to_pylist()])
                size = [ids.count(",") + 1 if ids else 0 for ids, _ in found]
                id_hash = [hashlib.sha256(ids.encode()).hexdigest() for ids, _ in found]
                text_hash = [hashlib.sha256(text).hexdigest() for _, text in found]
                columns = [part.column(0), pa.array(size, pa.int64()), pa.array(id_hash, pa.string()), pa.array(text_hash, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array([list(map(int, ids.split(","))) if ids else [] for ids, _ in found], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def encoded(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, the ids.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256`` the text decoded from
    them, which proves the round trip. A null text is empty and has no ids. Rows are treated one by one,
    so repeated rows and null ids come back as they are.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return in_arrow(keyed(docs, id_col, text_col), _round_trips(tokenizer_path, with_ids), schema)
