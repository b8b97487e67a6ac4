"""Merge the small files that continuous ingestion leaves in a corpus.

Every batch adds at least one file per language, so a corpus soon has far more files than its size asks
for. A compaction merges a language's small batches into one new batch folder of larger files. It changes
or deletes nothing that readers use: the new folder counts only once a line in the corpus's
``_compactions`` table says which batches it replaces, and from then on ``read_corpus`` leaves those out.
A job that stops midway leaves a folder that no one reads. A merged batch that the ingest repeats later
doesn't come back either.

Replaced folders stay until the corpus's owner deletes them; ``replaced_folders`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.session import delete_own, materialize, path_exists
from crawlsift.sources import corpus

TARGET_BYTES = 128 << 20


class RowsDiffer(RuntimeError):
    """Raised, with nothing replaced, when merged files don't hold as many rows as the old ones."""


def _write(rows: DataFrame, folder: str, n_files: int) -> None:
    """Adds one batch folder of ``n_files`` files; the language stays as its folder has it."""
    rows.repartition(n_files).write.mode("append").option("compression", "gzip").partitionBy("language", "batch_id").parquet(folder)


def _commit(spark: SparkSession, folder: str, language_folder: str, batch_ids: list[int], merged_id: int) -> None:
    """Makes readers use a merged batch instead of the old ones: a single file, so all or nothing."""
    lines = [(language_folder, batch_id, merged_id) for batch_id in batch_ids]
    spark.createDataFrame(lines, corpus.COMPACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/_compactions")


def _merge(spark: SparkSession, folder: str, language_folder: str, small: DataFrame, free_id: int, target: int) -> None:
    """Merge one language's small batches, if that gives fewer files."""
    batches = small.groupBy("batch_id", "batch_folder").agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("size")).collect()
    n_old, size = (sum(b[name] for b in batches) for name in ("n_files", "size"))
    rows = corpus.read_batches(spark, folder, [b.batch_folder for b in batches])
    n_files = max(1, round(size / target))
    while n_files < n_old:
        _write(rows.withColumn("batch_id", F.lit(free_id).cast("long")), folder, n_files)
        merged_folder = f"{batches[0].batch_folder.rsplit('/', 1)[0]}/batch_id={free_id}"
        size = spark.read.format("binaryFile").load(merged_folder).agg(F.sum("length")).first()[0]
        enough = max(1, round(size / target))
        if n_files <= enough:
            if corpus.read_batches(spark, folder, [merged_folder]).count() != rows.count():
                raise RowsDiffer(f"{merged_folder} doesn't hold the rows of the {len(batches)} batches that it would replace")
            _commit(spark, folder, language_folder, [b.batch_id for b in batches], free_id)
            return
        # many tiny files shrink when merged, so fewer will do
        delete_own(spark, merged_folder)
        n_files = enough


def compact_corpus(spark: SparkSession, folder: str, target: int = TARGET_BYTES) -> DataFrame:
    """Merge small files of a corpus written in batches to about ``target`` bytes each.

    Batches whose files all have at least half the target stay as they are, so large files are written
    once and a second run changes nothing. Returns one row per language: language, n_rows (read back
    afterwards), n_files_before, n_files_after, n_bytes.
    """
    if not path_exists(spark, f"{folder}/_compactions"):  # tells readers to watch out, before there is anything to leave out
        spark.createDataFrame([], corpus.COMPACTIONS_SCHEMA).write.parquet(f"{folder}/_compactions")
    before = materialize(corpus.corpus_files(spark, folder), "corpus-files")
    small_batches = before.filter(F.col("length") < target / 2).select("language_folder", "batch_id").distinct()
    small = materialize(before.join(small_batches, ["language_folder", "batch_id"], "left_semi"), "small-files")
    used = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(F.regexp_extract("path", "/batch_id=-([0-9]+)/", 1).alias("id"))
    free_id = -(used.filter("id <> ''").agg(F.max(F.col("id").cast("long"))).first()[0] or 0) - 1
    for language_folder, in small.groupBy("language_folder").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("language_folder").collect():
        _merge(spark, folder, language_folder, small.filter(F.col("language_folder") == language_folder), free_id, target)

    after = corpus.corpus_files(spark, folder).groupBy("language_folder").agg(F.count(F.lit(1)).alias("n_files_after"), F.sum("length").alias("n_bytes"))
    files = before.groupBy("language_folder").agg(F.count(F.lit(1)).alias("n_files_before")).join(after, "language_folder")
    rows = corpus.read_corpus(spark, folder).groupBy("language").agg(F.count(F.lit(1)).alias("n_rows"))
    name = F.coalesce(corpus.folder_language(F.col("language")), F.lit("__HIVE_DEFAULT_PARTITION__"))
    folder_name = F.regexp_replace(F.url_decode(F.replace(F.col("language_folder"), F.lit("+"), F.lit("%2B"))), "^language=", "")
    return materialize(files.withColumn("name", folder_name).join(rows.withColumn("name", name), "name").select("language", "n_rows", "n_files_before", "n_files_after", "n_bytes"), "compaction")


def replaced_folders(spark: SparkSession, folder: str) -> DataFrame:
    """(batch_folder): folders that compactions replaced or didn't finish, which nobody reads any more."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    held = files.select(F.regexp_replace("path", "/[^/]*$", "").alias("batch_folder")).filter("batch_folder like '%/batch_id=%'").distinct()
    return held.join(corpus.corpus_files(spark, folder).select("batch_folder"), "batch_folder", "left_anti")
