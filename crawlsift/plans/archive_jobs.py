"""Jobs over the staging folder snapshot (table ``staged_files``) and the chunk ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import base_name
from crawlsift.plans.acquisition_jobs import ledger_names
from crawlsift.sources import archives
from crawlsift.session import work_dir
from crawlsift.sources.tables import read_table

DEFAULT_BATCH_TIME = dt.datetime(2031, 3, 16, tzinfo=dt.timezone.utc)


def _staged(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "staged_files")


def wet_file_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Finished archives of the staging folder as whole-file rows."""
    return archives.finished_archives(_staged(spark, tables))


def gzip_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Every staged file flagged valid or not, with the failure when not."""
    return archives.validate_archives(_staged(spark, tables))


def wet_records(spark: SparkSession, tables: str) -> DataFrame:
    """One row per page record of every valid archive."""
    return archives.pages(archives.archive_records(_staged(spark, tables)))


def record_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Every record's parsed header map, type, url and raw length text."""
    recs = archives.parsed_records(archives.archive_records(_staged(spark, tables), with_text=False))
    return recs.select("file_path", "record_no", "headers", "warc_type", "url", "content_length")


def record_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with whether it becomes a page."""
    recs = archives.parsed_records(archives.archive_records(_staged(spark, tables), with_text=False))
    return recs.select("file_path", "record_no", "warc_type", archives.is_page(recs).alias("kept"))


def wet_parse_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Damaged archives and records with a non-numeric length, set aside with a reason.

    The quarantine list is kept as a Parquet table in ``output`` (a new work folder by
    default) for later inspection, and returned as read back.
    """
    folder = output or work_dir(spark, "quarantine")
    archives.quarantine(archives.archive_records(_staged(spark, tables), with_text=False)).write.mode(
        "overwrite").parquet(folder)
    return spark.read.schema("file_path string, record_no bigint, reason string").parquet(folder)


def record_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per file and lower-cased type, and how many carry a target URI."""
    recs = archives.parsed_records(archives.archive_records(_staged(spark, tables), with_text=False))
    return recs.groupBy("file_path", F.lower("warc_type").alias("warc_type")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((F.col("url") != F.lit("")).cast("bigint")).alias("n_with_url"),
    )


def stamp(pages: DataFrame, processed_at: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Pages with their source archive and one ingestion instant for the whole batch."""
    return pages.select("url", "raw_text", "file_path", F.lit(processed_at).alias("processed_at"), "record_no")


def provenance(spark: SparkSession, tables: str, processed_at: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Parsed pages stamped with source archive and batch time."""
    return stamp(archives.pages(archives.archive_records(_staged(spark, tables))), processed_at)


def staging_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every staged file: kind, validity, whether ledgered, and its page count."""
    staged = _staged(spark, tables)
    validity = archives.validate_archives(staged)
    page_counts = archives.pages(archives.archive_records(staged, with_text=False)).groupBy(
        F.col("file_path").alias("path")
    ).agg(F.count(F.lit(1)).alias("n_pages"))
    ledger = ledger_names(read_table(spark, tables, "chunk_ledger")).select(
        "chunk_name", F.lit(True).alias("in_ledger")
    )
    name = base_name(F.col("path"))
    kind = (
        F.when(F.col("path").endswith(archives.ARCHIVE_SUFFIX), "archive")
        .when(F.col("path").endswith(archives.PARTIAL_SUFFIX), "partial")
        .otherwise("other")
    )
    files = staged.select(
        "path",
        F.when(name.endswith(archives.PARTIAL_SUFFIX), F.expr("substring(path, 1, length(path) - 4)"))
        .otherwise(F.col("path")).alias("_stem"),
        kind.alias("kind"),
    ).select("path", base_name(F.col("_stem")).alias("chunk_name"), "kind")
    return (
        files.join(validity.select("path", "is_valid"), "path", "left")
        .join(ledger, "chunk_name", "left")
        .join(page_counts, "path", "left")
        .select(
            "path", "chunk_name", "kind", "is_valid",
            F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
            F.when((F.col("kind") == "archive") & F.col("is_valid"), F.coalesce("n_pages", F.lit(0)))
            .cast("bigint").alias("n_pages"),
        )
    )


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per reason (damaged archive or non-numeric length): files and records set aside."""
    q = archives.quarantine(archives.archive_records(_staged(spark, tables), with_text=False))
    kind = F.when(F.col("record_no").isNull(), "damaged archive").otherwise("non-numeric length")
    return q.groupBy(kind.alias("reason_kind")).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.sum(F.col("record_no").isNotNull().cast("bigint")).alias("n_records"),
    )
