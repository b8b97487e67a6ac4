"""Fast encoders for public tokenizer files, equal in result to the ``tokenizers`` library.

Rare words make up most of the distinct ones, so long strings are handed to compiled code.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split text into words before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_values() -> dict[str, int]:
    """The byte that each printable stand-in character of a byte-level vocabulary means."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_model(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@lru_cache(maxsize=2)
def unknown_letters(path: str) -> frozenset[str]:
    """Letters and numbers that the vocabulary's own library splits off, as its Unicode tables don't know them.

    Texts that hold one are for that library alone.
    """
    split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str

    def apart(pattern: str, neighbour: str) -> tuple[list[str], set[int]]:
        found = regex.findall(pattern, "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])))
        return found, {start for _, (start, _) in split(" ".join(neighbour + c for c in found))}

    letters, starts = apart(r"\p{L}", "a")
    unknown = [c for i, c in enumerate(letters) if 3 * i + 1 in starts]
    numbers, starts = apart(r"\p{N}", "-")
    unknown += [c for i, c in enumerate(numbers) if 3 * i + 1 not in starts]
    return frozenset(unknown)


#: Characters behind the scripts that most texts are written in; only they can be unknown letters.
RARE = re.compile("[\u0500-\U0010ffff]")


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary at ``path``; ids are ranks, and special strings in a text count as such."""
    model, value = read_model(path), byte_values()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(value[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)


def byte_level_ids(path: str, text: str) -> np.ndarray:
    return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point: 0 for white space, 1 for letters, 2 for numbers, 3 for anything else."""
    kinds = np.full(0x110000, 3, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        kinds[np.frombuffer("".join(regex.findall(pattern, every)).encode("utf-32-le"), np.uint32)] = kind
    return kinds


class WordEndEncoder:
    """Encodes with a lower-casing vocabulary whose words end in a marked token.

    White space separates words and carries no ids. Words are runs of letters, single numbers, runs of
    other characters, and English endings such as 's. Many texts are taken as one array of characters, in
    which a zero byte marks each word's end; that turns end-marked symbols into ordinary merges. Texts
    that hold a zero byte, a special token, a control character that counts as white space to some, or a
    letter that the ``tokenizers`` library doesn't know go to that library whole.
    """

    _UNUSUAL = "\x00\x1c\x1d\x1e\x1f"
    _END = "</w>"

    def __init__(self, path: str):
        model, value = read_model(path), byte_values()
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        vocab = model["model"]["vocab"]
        self.size = max([*vocab.values(), *(t["id"] for t in model["added_tokens"])]) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

        def as_bytes(token: str) -> bytes:
            word = token.removesuffix(self._END)
            return bytes(value[c] for c in word) + b"\0" * (word != token)

        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 0]): 256 + b for b in range(256)}
        for left, right in model["model"]["merges"]:
            ranks.setdefault(as_bytes(left + right), len(ranks))
        special = {t["content"] for t in model["added_tokens"]}
        self.ids = np.zeros(len(ranks), self.dtype)
        for token, i in vocab.items():
            if token not in special:
                self.ids[ranks[as_bytes(token)]] = i
        self.encoding = tiktoken.Encoding("word-end", pat_str="[^\\x00\n ]+\\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self.unknown = unknown_letters(path)

    def _marked(self, text: str) -> str:
        """The text with each word's end marked, and spaces for all white space but line feeds."""
        points = np.frombuffer(f"{text}\n\n\n".encode("utf-32-le"), np.uint32)
        kind = character_kinds()[points]
        ends = (kind > 0) & ((kind == 2) | (kind != np.append(kind[1:], 0)))
        quotes = np.flatnonzero(points == ord("'"))
        quotes = quotes[(quotes == 0) | (kind[quotes - 1] != 3)]  # inside a run of other characters it is one of them
        for endings, size in ((("s", "t", "m", "d"), 1), (("re", "ve", "ll"), 2)):
            for ending in endings:
                found = quotes[np.all([points[quotes + 1 + i] == ord(c) for i, c in enumerate(ending)], axis=0)]
                ends[found], ends[found + size] = False, True
        marked = np.zeros(len(points) + np.count_nonzero(ends), np.uint32)
        marked[np.arange(len(points)) + np.cumsum(ends) - ends] = np.where((kind == 0) & (points != 10), 32, points)
        return marked.tobytes().decode("utf-32-le")

    def _together(self, texts: list[str]) -> list[bytes]:
        text = unicodedata.normalize("NFC", "\n".join([t.replace("\n", " ") for t in texts])).replace("\u03a3", "\u03c3").lower()
        ranks = self.encoding.encode_to_numpy(self._marked(text))
        breaks = np.flatnonzero(ranks == 10).tolist()
        ids = self.ids[ranks]
        return [ids[start:end].tobytes() for start, end in zip([0, *[b + 1 for b in breaks]], breaks[: len(texts)])]

    def _is_plain(self, text: str) -> bool:
        return not ("<|" in text or any(c in text for c in self._UNUSUAL) or (not text.isascii() and RARE.search(text) and not self.unknown.isdisjoint(text)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """For each text, its ids as little-endian integers of ``dtype``."""
        plain = [self._is_plain(t) for t in texts]
        together = iter(self._together([t for t, p in zip(texts, plain) if p]))
        return [next(together) if p else np.array(self.library.encode(t, add_special_tokens=False).ids, self.dtype).tobytes() for t, p in zip(texts, plain)]


@lru_cache(maxsize=1)
def word_end_encoder(path: str) -> WordEndEncoder:
    return WordEndEncoder(path)
