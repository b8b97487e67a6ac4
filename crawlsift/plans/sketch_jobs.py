"""Figures of a growing corpus from small summaries, without reading it again.

Every batch leaves one row per language: its number of rows, a HyperLogLog sketch of its urls and a KLL
sketch of its token counts. Sketches merge without losing accuracy, however many there are, so any day's
totals come from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.functions.text import tokenize, word_count
from crawlsift.session import work_dir
from crawlsift.sources.tables import read_table

_SUMMARY = "language string, n_docs long, urls binary, tokens binary, batch long"
_URL_BITS = 14  # distinct urls within 0.8 %, in 16 KB
_TOKEN_K = 800  # ranks within 0.4 %
_DAY_MICROS = 86_400_000_000


def add_summaries(docs: DataFrame, folder: str) -> None:
    """Summarise the batches in ``docs``, each known by its processing time; one that comes again replaces its summary."""
    rows = docs.select("language", "url", F.unix_micros("processed_at").alias("batch"), word_count(tokenize(F.col("raw_text"))).alias("n_tokens"))
    summaries = rows.groupBy("batch", "language").agg(
        F.count(F.lit(1)).alias("n_docs"), F.hll_sketch_agg("url", _URL_BITS).alias("urls"), F.kll_sketch_agg_bigint("n_tokens", _TOKEN_K).alias("tokens"))
    summaries.repartition("batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)


def totals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """(language, day, n_docs, n_urls, median_tokens, p95_tokens): a language's corpus up to the end of each day that it has rows on."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("batch") / _DAY_MICROS).cast("int"))
    summaries = spark.read.schema(_SUMMARY).parquet(folder).withColumn("day", day)

    unions = {"n_docs": F.sum("n_docs"), "urls": F.hll_union_agg("urls"), "tokens": F.kll_merge_agg_bigint("tokens", _TOKEN_K)}
    days = summaries.groupBy("language", "day").agg(*[column.alias(name) for name, column in unions.items()])
    so_far = Window.partitionBy("language").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row per day
    totals = days.select("language", "day", *[column.over(so_far).alias(name) for name, column in unions.items()])
    quantile = lambda rank: F.kll_sketch_get_quantile_bigint("tokens", F.lit(rank))
    return totals.select("language", "day", "n_docs", F.hll_sketch_estimate("urls").alias("n_urls"), quantile(0.5).alias("median_tokens"), quantile(0.95).alias("p95_tokens"))


def corpus_sketches(spark: SparkSession, tables: str) -> DataFrame:
    """Documents, distinct urls and typical lengths per language as the corpus grew, day by day."""
    folder = work_dir(spark, "summaries")
    add_summaries(read_table(spark, tables, "crawl_docs"), folder)
    return totals_by_day(spark, folder)
