"""Read the named input tables of a data folder with declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Declaring the schema
keeps column types stable whatever the files' writer chose, and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRAWL_DOCS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("language", T.StringType()),
])

STAGED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

CRAWL_MANIFEST = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("crawl_id", T.StringType()),
    T.StructField("line", T.StringType()),
])

CHUNK_LEDGER = T.StructType([
    T.StructField("entry_no", T.LongType()),
    T.StructField("entry", T.StringType()),
])

LANG_BATCH_COUNTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("count", T.LongType()),
])

LANG_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("language", T.StringType()),
])

SCHEMAS = {
    "crawl_docs": CRAWL_DOCS,
    "staged_files": STAGED_FILES,
    "crawl_manifest": CRAWL_MANIFEST,
    "chunk_ledger": CHUNK_LEDGER,
    "lang_batch_counts": LANG_BATCH_COUNTS,
    "lang_samples": LANG_SAMPLES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())
