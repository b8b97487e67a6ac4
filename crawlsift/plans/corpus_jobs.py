"""Corpus statistics and row-level jobs over ``crawl_docs`` and the stored batch counts.

A micro-batch of the corpus is the set of rows sharing one ``processed_at``.
Aggregations are two-level where a hot key could otherwise land on one task
(the partial, map-side step of ``groupBy`` absorbs repeated keys), and top-k
reports use a ``row_number`` filter, which Spark plans with a partial per-task
group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.functions.text import base_name, tokenize, word_count
from crawlsift.session import materialize, spread
from crawlsift.sources.tables import read_table

DEFAULT_LANGUAGES = ("ru", "uk", "it", "de", "el")
DOC_COLUMNS = ["url", "raw_text", "file_path", "processed_at", "language"]


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crawl_docs")


def _token_docs(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus for token-heavy jobs, dealt out as the session asks."""
    return spread(read_table(spark, tables, "crawl_docs"))


def filter_languages(docs: DataFrame, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Rows whose language is on the allow-list (exact, case-sensitive); null never passes."""
    return docs.filter(F.col("language").isin(list(languages)))


def language_filter(spark: SparkSession, tables: str, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Keep only documents whose language is on the allow-list."""
    return filter_languages(_docs(spark, tables), languages).select(*DOC_COLUMNS)


LANGUAGE_FILTER_SQL = """
SELECT url, raw_text, file_path, processed_at, language FROM crawl_docs
WHERE language IN ('ru', 'uk', 'it', 'de', 'el')
"""


def count_languages(batch: DataFrame) -> DataFrame:
    """Rows per language of one batch, null language its own group."""
    return batch.groupBy("language").agg(F.count(F.lit(1)).alias("count"))


def language_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Documents per micro-batch and language, before any allow-list."""
    return _docs(spark, tables).groupBy(F.col("processed_at").alias("batch_at"), "language").agg(
        F.count(F.lit(1)).alias("count")
    )


LANGUAGE_COUNTS_SQL = """
SELECT processed_at AS batch_at, language, count(*) AS count FROM crawl_docs GROUP BY 1, 2
"""


def batch_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of each micro-batch."""
    return _docs(spark, tables).groupBy(F.col("processed_at").alias("batch_at")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


BATCH_ROW_COUNT_SQL = """
SELECT processed_at AS batch_at, count(*) AS n_rows FROM crawl_docs GROUP BY 1
"""


def batch_files(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct source archives of each micro-batch."""
    return _docs(spark, tables).select(F.col("processed_at").alias("batch_at"), "file_path").distinct()


BATCH_FILES_SQL = """
SELECT DISTINCT processed_at AS batch_at, file_path FROM crawl_docs
"""


def distinct_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages present in the corpus, null once if present."""
    return _docs(spark, tables).select("language").distinct()


DISTINCT_LANGUAGES_SQL = """
SELECT DISTINCT language FROM crawl_docs
"""


def slice_language(docs: DataFrame, lang: str | None) -> DataFrame:
    """Rows of one language (null selects the null-language rows), five document columns."""
    cond = F.col("language").isNull() if lang is None else (F.col("language") == F.lit(lang))
    return docs.filter(cond).select(*DOC_COLUMNS)


def language_slice(spark: SparkSession, tables: str, lang: str | None = "de") -> DataFrame:
    """Restrict the corpus to one language."""
    return slice_language(_docs(spark, tables), lang)


LANGUAGE_SLICE_SQL = """
SELECT url, raw_text, file_path, processed_at, language FROM crawl_docs WHERE language = 'de'
"""


def language_share_by_chunk(spark: SparkSession, tables: str) -> DataFrame:
    """Each source archive's language mix: documents per language and their share."""
    per = _docs(spark, tables).groupBy(base_name(F.col("file_path")).alias("chunk_name"), "language").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    total = F.sum("n_docs").over(Window.partitionBy("chunk_name"))
    return per.select("chunk_name", "language", "n_docs", (F.col("n_docs") / total).alias("share"))


LANGUAGE_SHARE_BY_CHUNK_SQL = """
SELECT chunk_name, language, n_docs, n_docs::DOUBLE / sum(n_docs) OVER (PARTITION BY chunk_name) AS share
FROM (SELECT regexp_extract(file_path, '[^/]*$') AS chunk_name, language, count(*) AS n_docs
      FROM crawl_docs GROUP BY 1, 2)
"""


def fill_nulls(docs: DataFrame) -> DataFrame:
    """Null string fields become ''; processed_at is left alone."""
    return docs.na.fill("", subset=["url", "raw_text", "file_path", "language"])


def null_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Replace null text fields of documents with empty strings."""
    return fill_nulls(_docs(spark, tables)).select(*DOC_COLUMNS)


NULL_FILL_SQL = """
SELECT coalesce(url, '') AS url, coalesce(raw_text, '') AS raw_text, coalesce(file_path, '') AS file_path,
       processed_at, coalesce(language, '') AS language
FROM crawl_docs
"""


def corpus_replay_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct full rows with how many times each was stored."""
    return _docs(spark, tables).groupBy(*DOC_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


CORPUS_REPLAY_REPAIR_SQL = """
SELECT url, raw_text, file_path, processed_at, language, count(*) AS copies
FROM crawl_docs GROUP BY ALL
"""


def preview_order() -> list:
    """language (nulls first), url, processed_at, file_path, raw_text (nulls first)."""
    return [F.col("language").asc_nulls_first(), F.col("url"), F.col("processed_at"),
            F.col("file_path"), F.col("raw_text").asc_nulls_first()]


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in a fixed total order (a top-n, not a full sort)."""
    return df.orderBy(*preview_order()).limit(n)


def output_preview(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first few corpus rows, deterministically."""
    return preview(_docs(spark, tables).select(*DOC_COLUMNS), n)


OUTPUT_PREVIEW_SQL = """
SELECT url, raw_text, file_path, processed_at, language FROM crawl_docs
ORDER BY language NULLS FIRST, url, processed_at, file_path, raw_text NULLS FIRST LIMIT 5
"""


def url_repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """URLs captured more than once, with how their text, language and batches vary."""
    return (
        _docs(spark, tables).groupBy("url").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("raw_text").alias("n_texts"),
            F.count_distinct("language").alias("n_languages"),
            F.min("processed_at").alias("first_seen"),
            F.max("processed_at").alias("last_seen"),
            F.count_distinct("processed_at").alias("n_batches"),
        ).filter(F.col("n_rows") >= 2)
    )


URL_REPEAT_REPORT_SQL = """
SELECT url, count(*) AS n_rows, count(DISTINCT raw_text) AS n_texts, count(DISTINCT language) AS n_languages,
       min(processed_at) AS first_seen, max(processed_at) AS last_seen, count(DISTINCT processed_at) AS n_batches
FROM crawl_docs GROUP BY url HAVING count(*) >= 2
"""


def page_versions(docs: DataFrame) -> DataFrame:
    """One row per version of each url: version_no, raw_text, valid_from, valid_to, n_captures.

    A version is a run of captures with equal text, ordered by time, then text (null first). Texts are
    numbered within each (url, batch); only one row per batch takes part in the order over a whole url,
    so a url with very many captures is spread over tasks.
    """
    batch = ["url", "processed_at"]
    texts = docs.groupBy(*batch, "raw_text").agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy(*batch).orderBy(F.col("raw_text").asc_nulls_first())
    over = Window.partitionBy("url").orderBy("processed_at")
    content = F.struct(F.sha2("raw_text", 256))
    batches = (
        texts.groupBy(*batch).agg(
            F.min(F.struct("raw_text", content.alias("id")))["id"].alias("first"),
            F.max(F.struct("raw_text", content.alias("id")))["id"].alias("last"), F.count(F.lit(1)).alias("n_texts"))
        .withColumn("continued", F.col("first").eqNullSafe(F.lag("last").over(over)).cast("int"))
        .withColumn("new", F.col("n_texts") - F.col("continued"))
        .select(
            F.col("url").alias("u"), F.col("processed_at").alias("at"), "n_texts",
            (F.sum("new").over(over) - F.col("new") - F.col("continued")).alias("before"),
            F.min(F.when(F.col("new") > 0, F.col("processed_at"))).over(over.rowsBetween(1, Window.unboundedFollowing)).alias("next_at"),
        )
    )
    numbered = texts.withColumn("pos", F.row_number().over(within)).join(
        batches, F.col("url").eqNullSafe(F.col("u")) & F.col("processed_at").eqNullSafe(F.col("at")))
    until = F.when(F.col("pos") < F.col("n_texts"), F.col("processed_at")).otherwise(F.col("next_at"))
    return numbered.groupBy("url", (F.col("before") + F.col("pos")).alias("version_no")).agg(
        F.min("raw_text").alias("raw_text"), F.min("processed_at").alias("valid_from"), F.max(until).alias("valid_to"),
        F.sum("n").alias("n_captures"),
    )


def page_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which text each page showed, from when to when, across its captures."""
    return page_versions(_docs(spark, tables))


PAGE_HISTORY_SQL = """
WITH captures AS (
  SELECT url, raw_text, processed_at, row_number() OVER w AS n, lag(raw_text) OVER w AS previous
  FROM crawl_docs WINDOW w AS (PARTITION BY url ORDER BY processed_at, raw_text NULLS FIRST)
),
numbered AS (
  SELECT *, sum(CASE WHEN n = 1 OR raw_text IS DISTINCT FROM previous THEN 1 ELSE 0 END)
    OVER (PARTITION BY url ORDER BY n) AS version_no
  FROM captures
),
versions AS (
  SELECT url, version_no::BIGINT AS version_no, min(raw_text) AS raw_text, min(processed_at) AS valid_from, count(*) AS n_captures
  FROM numbered GROUP BY 1, 2
)
SELECT url, version_no, raw_text, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY version_no) AS valid_to, n_captures
FROM versions
"""


def tokenize_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Every row's tokens under the near-duplicate token rule."""
    return _token_docs(spark, tables).select("url", "processed_at", tokenize(F.col("raw_text")).alias("tokens"))


TOKENS_SQL = r"""
CASE WHEN raw_text IS NULL THEN []::VARCHAR[]
     WHEN regexp_replace(lowered, '[ \t\n\x0B\f\r]+$', '') = '' AND raw_text <> '' THEN []::VARCHAR[]
     ELSE string_split_regex(regexp_replace(lowered, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END
"""

# lower case as Java does it: a capital sigma ending a word becomes the final sigma
LOWERED_DOCS_SQL = r"""
lowered_docs AS (
  SELECT *, lower(regexp_replace(raw_text, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS lowered FROM crawl_docs
),
tokenized AS (SELECT *, """ + TOKENS_SQL + """ AS tokens FROM lowered_docs)
"""

TOKENIZE_SQL = "WITH " + LOWERED_DOCS_SQL + "SELECT url, processed_at, tokens FROM tokenized"


def token_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of non-empty tokens of every row."""
    return _token_docs(spark, tables).select(
        "url", "processed_at", "language", word_count(tokenize(F.col("raw_text"))).alias("token_count")
    )


TOKEN_COUNT_SQL = "WITH " + LOWERED_DOCS_SQL + """
SELECT url, processed_at, language, len(list_filter(tokens, lambda t: t <> ''))::BIGINT AS token_count FROM tokenized
"""


def token_frequency_table(docs: DataFrame) -> DataFrame:
    """(language, token, count, n_docs) over non-empty tokens.

    Every row's tokens are followed by its distinct ones, so one grouping, combined before the shuffle,
    counts both.
    """
    def marked(tokens, as_row: int):
        return F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(as_row).alias("as_row")))

    rows = docs.select("language", F.filter(tokenize(F.col("raw_text")), lambda t: t != F.lit("")).alias("words"))
    words = rows.select("language", F.inline(F.concat(marked("words", 0), marked(F.array_distinct("words"), 1))))
    return words.groupBy("language", "token").agg(
        F.sum(1 - F.col("as_row")).alias("count"), F.sum("as_row").alias("n_docs")
    )


def token_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """How often each token occurs in each language, and in how many rows."""
    return token_frequency_table(_token_docs(spark, tables))


TOKEN_FREQUENCIES_SQL = "WITH " + LOWERED_DOCS_SQL + """,
numbered AS (SELECT row_number() OVER () AS rid, language, tokens FROM tokenized),
words AS (SELECT rid, language, unnest(tokens) AS token FROM numbered)
SELECT language, token, count(*) AS count, count(DISTINCT rid) AS n_docs
FROM words WHERE token <> '' GROUP BY language, token
"""


def word_pairs(docs: DataFrame) -> DataFrame:
    """(language, first_word, second_word, n_pairs, dice) for all words that follow each other in a text."""
    words = F.filter(tokenize(F.col("raw_text")), lambda t: t != F.lit(""))
    rows = docs.select("language", words.alias("words")).filter(F.size("words") > 1)
    places = F.sequence(F.lit(0), F.size("words") - 2)
    each = rows.select("language", F.inline(F.transform(places, lambda i: F.struct(F.get("words", i).alias("first_word"), F.get("words", i + 1).alias("second_word")))))
    # stored, so that the joins at a very common word can be split
    pairs = materialize(each.groupBy("language", "first_word", "second_word").agg(F.count(F.lit(1)).alias("n_pairs")), "word-pairs")
    counted = pairs
    for word, count in (("first_word", "n_first"), ("second_word", "n_second")):
        totals = materialize(pairs.groupBy(F.col("language").alias("of"), F.col(word).alias("word")).agg(F.sum("n_pairs").alias(count)), "word-totals")
        counted = counted.join(totals, F.col("language").eqNullSafe(F.col("of")) & (F.col(word) == F.col("word"))).drop("of", "word")
    return counted.select("language", "first_word", "second_word", "n_pairs", (2 * F.col("n_pairs") / (F.col("n_first") + F.col("n_second"))).alias("dice"))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Which words go together in each language: neighbouring words with their frequency and Dice coefficient."""
    return word_pairs(_token_docs(spark, tables))


COLLOCATIONS_SQL = "WITH " + LOWERED_DOCS_SQL + """,
words AS (SELECT language, list_filter(tokens, lambda t: t <> '') AS w FROM tokenized),
pairs AS (SELECT language, unnest(list_zip(w[:-2], w[2:])) AS p FROM words WHERE len(w) > 1),
counts AS (SELECT language, p[1] AS first_word, p[2] AS second_word, count(*) AS n_pairs FROM pairs GROUP BY ALL)
SELECT *, 2 * n_pairs / (sum(n_pairs) OVER (PARTITION BY language, first_word) + sum(n_pairs) OVER (PARTITION BY language, second_word))::DOUBLE AS dice
FROM counts
"""


def top_tokens(freq: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tokens per language, ties by token."""
    order = Window.partitionBy("language").orderBy(F.col("count").desc(), F.col("token"))
    return (
        freq.select("language", "token", "count")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("language", "rank", "token", "count")
    )


def top_tokens_per_language(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The twenty most frequent tokens of each language."""
    docs = _token_docs(spark, tables)
    words = docs.select("language", F.explode(F.filter(tokenize(F.col("raw_text")), lambda t: t != F.lit(""))).alias("token"))
    freq = words.groupBy("language", "token").agg(F.count(F.lit(1)).alias("count"))
    return top_tokens(freq, k)


TOP_TOKENS_PER_LANGUAGE_SQL = "WITH " + LOWERED_DOCS_SQL + """,
words AS (SELECT language, unnest(tokens) AS token FROM tokenized),
freq AS (SELECT language, token, count(*) AS count FROM words WHERE token <> '' GROUP BY 1, 2)
SELECT language, rank::INTEGER AS rank, token, count FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY count DESC, token) AS rank FROM freq
) WHERE rank <= 20
"""


def corpus_language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per language: documents, distinct urls, empty documents and token statistics."""
    docs = _token_docs(spark, tables).select("language", "url", word_count(tokenize(F.col("raw_text"))).alias("tc"))
    per_url = docs.groupBy("language", "url").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.when(F.col("tc") == 0, 1).otherwise(0)).alias("n_empty"),
        F.sum("tc").alias("n_tokens"),
        F.max("tc").alias("max_tokens"),
    )
    return per_url.groupBy("language").agg(
        F.sum("n_docs").alias("n_docs"),
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("n_empty").cast("bigint").alias("n_empty"),
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.max("max_tokens").alias("max_tokens"),
    ).select(
        "language", "n_docs", "n_urls", "n_empty", "n_tokens",
        (F.col("n_tokens") / F.col("n_docs")).alias("mean_tokens"), "max_tokens",
    )


CORPUS_LANGUAGE_REPORT_SQL = "WITH " + LOWERED_DOCS_SQL + """,
counted AS (SELECT language, url, len(list_filter(tokens, lambda t: t <> '')) AS tc FROM tokenized)
SELECT language, count(*) AS n_docs, count(DISTINCT url) AS n_urls, count(*) FILTER (WHERE tc = 0) AS n_empty,
       sum(tc)::BIGINT AS n_tokens, sum(tc)::DOUBLE / count(*) AS mean_tokens, max(tc)::BIGINT AS max_tokens
FROM counted GROUP BY language
"""


def counts_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The stored per-batch language counts, as read."""
    return read_table(spark, tables, "lang_batch_counts")


COUNTS_SCAN_SQL = """
SELECT source_file, language, count FROM lang_batch_counts
"""


def total_languages(counts: DataFrame) -> DataFrame:
    """Totals per language over stored batch counts, and in how many batch files it appears."""
    return counts.groupBy("language").agg(
        F.sum("count").alias("total"), F.count_distinct("source_file").alias("n_batches")
    )


def language_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total documents per language across all stored batch counts."""
    return total_languages(read_table(spark, tables, "lang_batch_counts"))


LANGUAGE_TOTALS_SQL = """
SELECT language, sum(count)::BIGINT AS total, count(DISTINCT source_file) AS n_batches
FROM lang_batch_counts GROUP BY language
"""
