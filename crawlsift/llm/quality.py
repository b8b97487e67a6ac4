"""Quality rules: text statistics, plain limits, and robust multivariate outliers.

Everything here is built-in Spark expressions. Documents that pass the plain limits are described by a
vector of transformed statistics. For each language and source, concentration steps look for the subset
of documents whose covariance has the smallest determinant (Rousseeuw and Van Driessen, 1999): starting
from medians, each step keeps the share of documents nearest to the centre and estimates anew. Documents
far from the final centre, in Mahalanobis distance, are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.steps import stored

_SPACE = "[\\x20\\x09-\\x0D]+"
_WINDOW = 8
#: The vector, and the least spread that a group is given in each direction: a group whose clean
#: documents all agree would otherwise reject any other value.
VECTOR = {"word_length": 0.12, "symbol_rate": 0.05, "line_copies": 0.10, "word_copies": 0.05}


def _statistics(docs: DataFrame, id_col: str, text_col: str, keep: list[Column]) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    read = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        *keep,
        words.alias("words"),
        lines.alias("lines"),
        F.char_length(F.regexp_replace(text, _SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    n = F.size("words")
    hashed = F.when(n >= _WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(n - (_WINDOW - 1), F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, _WINDOW))))
    counted = read.select(
        "doc_id", *[k for k in read.columns if k not in ("doc_id", "words", "lines")], n.cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), hashed.alias("windows"),
    )
    # windows in order of their hash, only where some window comes twice
    ranked = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    twice = F.filter("ranked", lambda w, i: (F.get("ranked", i - 1)["h"] == w["h"]) | (F.get("ranked", i + 1)["h"] == w["h"]))
    found = counted.withColumn("ranked", ranked).drop("windows").withColumn("starts", F.array_sort(F.transform(twice, lambda w: w["i"]))).drop("ranked")
    covered = F.transform("starts", lambda s, i: F.least(F.lit(_WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(_WINDOW))))
    return found.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).drop("starts")


def _distance(vector: list[str]) -> tuple[list[tuple[str, Column]], Column]:
    """Cholesky factors of the group's covariance as columns to add in order, and the squared distance."""
    steps: list[tuple[str, Column]] = []
    for i, a in enumerate(vector):
        for j, b in enumerate(vector[: i + 1]):
            rest = F.col(f"c_{b}_{a}" if i != j else f"c_{a}_{a}") - sum((F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in vector[:j]), F.lit(0.0))
            steps.append((f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{b}_{b}")))
    for i, a in enumerate(vector):
        rest = F.col(a) - F.col(f"m_{a}") - sum((F.col(f"l_{a}_{k}") * F.col(f"z_{k}") for k in vector[:i]), F.lit(0.0))
        steps.append((f"z_{a}", rest / F.col(f"l_{a}_{a}")))
    return steps, sum((F.col(f"z_{a}") ** 2 for a in vector), F.lit(0.0))


def _with_distance(points: DataFrame, centres: DataFrame, groups: list[str]) -> DataFrame:
    steps, distance = _distance(list(VECTOR))
    factors = [s for s in steps if s[0].startswith("l_")]
    for name, column in factors:
        centres = centres.withColumn(name, column)
    same = [points[g].eqNullSafe(centres[g]) for g in groups]
    joined = points.join(centres, same, "left").drop(*[centres[g] for g in groups])
    for name, column in steps[len(factors) :]:
        joined = joined.withColumn(name, column)
    return joined.withColumn("distance", distance).select(*points.columns, "distance")


def chi_square_share(x: float, dims: int) -> float:
    """The share of a chi-square distribution with an even number of dimensions that lies below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))


def chi_square_limit(share: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, dims) < share else (low, middle)
    return high


def _centres(points: DataFrame, groups: list[str], share: float, steps: int) -> DataFrame:
    """Centre (m_) and covariance (c_) of each group's most concentrated documents."""
    vector, dims = list(VECTOR), len(VECTOR)
    widen = share / chi_square_share(chi_square_limit(share, dims), dims + 2)
    floor = {a: s * s for a, s in VECTOR.items()}
    middle = points.groupBy(*groups).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in vector])
    diagonal = [F.lit(floor[a] if a == b else 0.0).alias(f"c_{a}_{b}") for i, a in enumerate(vector) for b in vector[i:]]
    centres = stored(middle.select("*", *diagonal), "quality-centres")
    for _ in range(steps):
        near = _with_distance(points, centres, groups)
        limits = stored(near.groupBy(*groups).agg(F.percentile_approx("distance", share, 1000).alias("limit")), "quality-limits")
        same = [near[g].eqNullSafe(limits[g]) for g in groups]
        inner = near.join(limits, same).drop(*[limits[g] for g in groups]).filter("distance <= limit")
        spread = [
            (F.covar_pop(a, b) * widen + (floor[a] if a == b else 0.0)).alias(f"c_{a}_{b}") for i, a in enumerate(vector) for b in vector[i:]
        ]
        centres = stored(inner.groupBy(*groups).agg(*[F.avg(a).alias(f"m_{a}") for a in vector], *spread), "quality-centres")
    return centres


def judged(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"),
    share: float = 0.75, steps: int = 3, accepted: float = 1 - 1e-8, carry: bool = False,
) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance.

    ``base_failed``: under 20 words, or over 30 % of the words in 8-word windows that the text repeats.
    Other documents are kept unless their distance passes the chi-square limit for ``accepted``.
    ``share`` is the part of a group that the estimate rests on. Null texts are empty and fail; null
    groups form a group of their own; repeated rows each count. With ``carry``, ``row`` has the input row.
    """
    keep = [F.col(g).alias(f"group_{i}") for i, g in enumerate(group_cols)]
    groups = [f"group_{i}" for i in range(len(group_cols))]
    if carry:
        keep.append(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    n = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = stored(
        _statistics(docs, id_col, text_col, keep)
        .withColumn("base_failed", failed)
        .withColumn("word_length", F.log(F.greatest("word_chars", F.lit(1)) / n))
        .withColumn("symbol_rate", F.log1p(F.col("n_symbols") / n))
        .withColumn("line_copies", F.log1p(F.col("n_dup_lines") * 20 / n))
        .withColumn("word_copies", F.col("n_repeat_words") / n),
        "quality-statistics",
    )
    points = counts.filter("not base_failed").select(*groups, *VECTOR)
    out = _with_distance(counts, _centres(points, groups, share, steps), groups)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square_limit(accepted, len(VECTOR)))
    return out.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance", *(["row"] if carry else [])
    )
