"""Text column expressions: the near-duplicate token rule and related helpers.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators of the token rule: space, tab, LF, vertical tab, form feed and CR
# (the ASCII white-space class of Java regular expressions).
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Characters up to U+0020: what "blank" means for texts, ledger lines and headers.
_LOW_CHARS = "[\\x00-\\x20]"
_LOW = "".join(map(chr, range(0x21)))
_SEPARATORS = " \t\n\x0b\f\r"


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` and cut it at every ASCII white-space character.

    Every cut counts, so a leading separator or a run of separators gives empty
    tokens, which are kept; empty tokens at the end are dropped. ``''`` gives
    ``['']``, separator-only text gives ``[]`` and null gives ``[]``.
    """
    lowered = F.lower(text)
    trimmed = F.rtrim(lowered, F.lit(_SEPARATORS))
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when((trimmed == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR_CLASS, -1))
    )


def token_set(tokens: Column) -> Column:
    """Distinct tokens, the empty token included, in a canonical (sorted) order."""
    return F.sort_array(F.array_distinct(tokens))


def has_word(elements: Column) -> Column:
    """True when a token array holds at least one non-empty token."""
    return F.exists(elements, lambda t: t != F.lit(""))


def has_word_text(text: Column) -> Column:
    """True when ``text`` would give a non-empty token: it holds a character that is not a separator.

    Equivalent to ``has_word(tokenize(text))`` but a single cheap scan, so it is safe
    to evaluate early (filters are pushed towards the scan).
    """
    return F.coalesce(text.rlike("[^ \\t\\n\\x0B\\f\\r]"), F.lit(False))


def word_count(tokens: Column) -> Column:
    """Number of non-empty tokens, repeats counted."""
    return F.size(F.filter(tokens, lambda t: t != F.lit(""))).cast("bigint")


def is_blank(text: Column) -> Column:
    """True for null text and for text made only of characters up to U+0020."""
    return text.isNull() | (F.regexp_replace(text, _LOW_CHARS + "+", "") == F.lit(""))


def trim_low(text: Column) -> Column:
    """Trim characters up to U+0020 (spaces, tabs, CR, LF, ...) from both ends."""
    return F.trim(text, F.lit(_LOW))


def base_name(path: Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(path, "/", -1)


def url_host(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?`` or ``#``; null without ``://``."""
    return F.when(
        F.instr(url, "://") > 0,
        F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)),
    )


def jaccard_distance(a: Column, b: Column) -> Column:
    """``1 - |a ∩ b| / |a ∪ b|`` for two arrays of distinct elements, in double arithmetic."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.lit(1.0) - inter / union
