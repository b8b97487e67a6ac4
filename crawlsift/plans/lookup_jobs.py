"""Fetch all captures of given urls without reading the whole corpus.

The corpus is stored once more for this: in folders by a hash of the url, and sorted by url within them.
A lookup opens only the folders that its urls fall into. For a short list, Parquet's statistics and Bloom
filters then skip all row groups but those that hold one of the urls.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.session import work_dir
from crawlsift.sources.corpus import DOC_COLUMNS
from crawlsift.sources.tables import CRAWL_DOCS, read_table

ROWS_PER_FOLDER = 200_000
_SHORT_LIST = 100
_ROW_GROUP_BYTES = 8 << 20


def _folder(url: Column, folders: int | Column) -> Column:
    return F.pmod(F.xxhash64(url), folders).cast("long")


def write_for_lookup(docs: DataFrame, path: str, rows_per_folder: int = ROWS_PER_FOLDER, row_group_bytes: int = _ROW_GROUP_BYTES) -> None:
    """Store documents by url. The captures of a very frequent url spread over several files."""
    folders = max(1, -(-docs.count() // rows_per_folder))
    rows = docs.select(*DOC_COLUMNS, F.lit(folders).cast("long").alias("folders"), _folder(F.col("url"), folders).alias("folder"))
    ordered = rows.repartitionByRange("folder", "url", "processed_at").sortWithinPartitions("folder", "url", "processed_at")
    ordered.write.option("parquet.bloom.filter.enabled#url", "true").option("parquet.block.size", row_group_bytes).partitionBy("folders", "folder").parquet(path)


def lookup(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """All stored rows whose url is in ``urls`` (column ``url``), unchanged and as often as stored.

    Urls compare exactly. One that is asked for twice counts once, and one that isn't stored gives no row.
    """
    stored = spark.read.schema(f"{CRAWL_DOCS.simpleString()[7:-1].replace(':', ' ')}, folders long, folder long").parquet(path)
    folders = stored.select("folders").first()
    if folders is None:
        return stored.select(*DOC_COLUMNS)
    wanted = urls.select("url").distinct()
    asked = [r[0] for r in wanted.select(_folder(F.col("url"), folders[0])).distinct().collect()]  # at most one per folder
    rows = stored.filter(F.col("folder").isin(asked))
    short = [r.url for r in wanted.limit(_SHORT_LIST + 1).collect()]
    if len(short) <= _SHORT_LIST:
        # one comparison for each url, as Bloom filters answer only those
        rows = rows.filter(reduce(or_, [F.col("url") == url for url in short], F.lit(False)))
    else:
        rows = rows.join(wanted, "url", "left_semi")
    return rows.select(*DOC_COLUMNS)


def page_lookup(spark: SparkSession, tables: str, urls: list[str] | None = None) -> DataFrame:
    """Every capture of the given urls, by default of all that the newest batch holds."""
    docs = read_table(spark, tables, "crawl_docs")
    path = work_dir(spark, "lookup")
    write_for_lookup(docs, path)
    newest = docs.agg(F.max("processed_at").alias("processed_at"))
    wanted = docs.join(F.broadcast(newest), "processed_at") if urls is None else spark.createDataFrame([(url,) for url in urls], "url string")
    return lookup(spark, path, wanted)


# Reference SQL (DuckDB dialect) for the default lookup.
PAGE_LOOKUP_SQL = """
SELECT url, raw_text, file_path, processed_at, language FROM crawl_docs
WHERE url IN (SELECT url FROM crawl_docs WHERE processed_at = (SELECT max(processed_at) FROM crawl_docs))
"""
