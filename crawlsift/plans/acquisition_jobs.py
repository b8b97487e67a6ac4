"""Acquisition jobs: which chunks a crawl lists, which are processed, staged or pending.

Inputs are the raw manifest lines (``crawl_manifest``), the raw ledger lines
(``chunk_ledger``) and the staging snapshot (``staged_files``). Lines are trimmed
of characters up to U+0020 and blank ones dropped; names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.functions.text import base_name, trim_low
from crawlsift.session import materialize, path_exists, work_dir
from crawlsift.sources import archives
from crawlsift.sources.tables import CHUNK_LEDGER, read_table

DEFAULT_CRAWL = "WEBARC-2031-09"
DEFAULT_BASE = "https://archive.example.org"


def manifest_chunks(manifest: DataFrame, crawl: str | None = None) -> DataFrame:
    """(crawl_id, chunk_path, chunk_name, first_line_no), one row per distinct listed path."""
    lines = manifest.select("crawl_id", "line_no", trim_low(F.col("line")).alias("chunk_path")).filter(
        F.col("chunk_path") != F.lit("")
    )
    if crawl is not None:
        lines = lines.filter(F.col("crawl_id") == F.lit(crawl))
    return lines.groupBy("crawl_id", "chunk_path").agg(F.min("line_no").alias("first_line_no")).select(
        "crawl_id", "chunk_path", base_name(F.col("chunk_path")).alias("chunk_name"), "first_line_no"
    )


def ledger_names(ledger: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty chunk names of the ledger."""
    return ledger.select(trim_low(F.col("entry")).alias("chunk_name")).filter(
        F.col("chunk_name") != F.lit("")
    ).distinct()


def manifest_scan(spark: SparkSession, tables: str, crawl: str | None = None) -> DataFrame:
    """The chunks a crawl's manifest names, once each."""
    return manifest_chunks(read_table(spark, tables, "crawl_manifest"), crawl)


def chunk_locations(spark: SparkSession, tables: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Each listed chunk's file name and download location."""
    return manifest_chunks(read_table(spark, tables, "crawl_manifest")).select(
        "crawl_id", "chunk_path", "chunk_name", F.concat(F.lit(base + "/"), F.col("chunk_path")).alias("chunk_url")
    )


def ledger_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The set of chunk names already processed."""
    return ledger_names(read_table(spark, tables, "chunk_ledger"))


def pending(manifest: DataFrame, ledger: DataFrame, crawl: str | None = DEFAULT_CRAWL) -> DataFrame:
    """Manifest chunks whose name the ledger does not record.

    A crawl asks this for every wave, so the ledger is shuffled: a broadcast would go through the driver each time.
    """
    return manifest_chunks(manifest, crawl).join(ledger_names(ledger).hint("merge"), "chunk_name", "left_anti").select(
        "chunk_path", "chunk_name", "first_line_no"
    )


def pending_chunks(spark: SparkSession, tables: str, crawl: str = DEFAULT_CRAWL) -> DataFrame:
    """Manifest chunks not yet processed."""
    return pending(read_table(spark, tables, "crawl_manifest"), read_table(spark, tables, "chunk_ledger"), crawl)


def finished_chunk_names(staged: DataFrame) -> DataFrame:
    """Base names of staged ``.wet.gz`` files that inflate completely."""
    valid = archives.validate_archives(archives.finished_archives(staged)).filter("is_valid")
    return valid.select(base_name(F.col("path")).alias("chunk_name")).distinct()


def ledger_update(ledger: DataFrame, finished: DataFrame) -> DataFrame:
    """(chunk_name, is_new) for the union of recorded and finished names."""
    known = ledger_names(ledger).select("chunk_name", F.lit(False).alias("is_new"))
    # a ledger grows with every batch; as a broadcast, it would go through the driver each time
    new = finished.join(known.hint("merge"), "chunk_name", "left_anti").select("chunk_name", F.lit(True).alias("is_new"))
    return known.unionByName(new)


def append_to_ledger(update: DataFrame, ledger_folder: str) -> int:
    """Append the new names of a ``ledger_update`` to a ledger table folder; returns how many.

    Existing ledger files are never rewritten: the new names go in new files.
    """
    new = materialize(update.filter("is_new").select(F.col("chunk_name").alias("entry")), "ledger-new")
    count = new.count()
    if count:
        new.coalesce(1).write.mode("append").parquet(ledger_folder)
    return count


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A ledger table folder as raw entries. Only a folder that doesn't exist counts as empty."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CHUNK_LEDGER)
    return spark.read.schema("entry string").parquet(folder).select(F.lit(0).cast("bigint").alias("entry_no"), "entry")


def ledger_append(spark: SparkSession, tables: str, ledger_folder: str | None = None) -> DataFrame:
    """Record newly finished chunks; ledger names and those chunks, each once, with whether it was new.

    New names are appended to ``ledger_folder`` (a new work folder by default), which continues
    the table ``chunk_ledger``; neither's existing entries change. Repeating a call adds nothing.
    """
    folder = ledger_folder or work_dir(spark, "ledger")
    known = read_table(spark, tables, "chunk_ledger").select("entry_no", "entry").unionByName(read_ledger(spark, folder))
    update = materialize(ledger_update(known, finished_chunk_names(read_table(spark, tables, "staged_files"))), "ledger-update")
    append_to_ledger(update, folder)
    return update


def staged_chunk_names(staged: DataFrame) -> DataFrame:
    """Distinct base names of staged ``.wet.gz`` files."""
    return archives.finished_archives(staged).select(base_name(F.col("path")).alias("chunk_name")).distinct()


def intake_wave(manifest: DataFrame, ledger: DataFrame, staged: DataFrame,
                window: int = 1000, crawl: str = DEFAULT_CRAWL) -> DataFrame:
    """The next chunks to fetch so that staging holds at most ``window`` unprocessed archives."""
    names = ledger_names(ledger)
    staged_names = staged_chunk_names(staged)
    waiting = staged_names.join(names, "chunk_name", "left_anti").count()
    room = window - waiting
    candidates = pending(manifest, ledger, crawl).join(staged_names, "chunk_name", "left_anti")
    if room <= 0:
        return candidates.limit(0).withColumn("wave_rank", F.lit(0).cast("bigint"))
    wave = candidates.orderBy("first_line_no").limit(room)
    return wave.withColumn("wave_rank", F.row_number().over(Window.orderBy("first_line_no")).cast("bigint"))


def bounded_intake(spark: SparkSession, tables: str, window: int = 1000, crawl: str = DEFAULT_CRAWL) -> DataFrame:
    """Next wave of chunks to fetch under the staging window."""
    return intake_wave(read_table(spark, tables, "crawl_manifest"), read_table(spark, tables, "chunk_ledger"),
                       read_table(spark, tables, "staged_files"), window, crawl).select(
        "chunk_path", "chunk_name", "first_line_no", "wave_rank")


def chunk_status(manifest: DataFrame, ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """(crawl_id, chunk_name, status, n_paths) for every listed chunk."""
    listed = manifest_chunks(manifest).groupBy("crawl_id", "chunk_name").agg(
        F.count(F.lit(1)).alias("n_paths")
    )
    done = ledger_names(ledger).select("chunk_name", F.lit(True).alias("done"))
    validity = archives.validate_archives(archives.finished_archives(staged)).select(
        base_name(F.col("path")).alias("chunk_name"), "is_valid"
    ).groupBy("chunk_name").agg(F.max(F.col("is_valid").cast("int")).alias("any_valid"))
    partial = staged.filter(F.col("path").endswith(archives.PARTIAL_SUFFIX)).select(
        F.expr("substring(path, 1, length(path) - 4)").alias("p")
    ).select(base_name(F.col("p")).alias("chunk_name"), F.lit(True).alias("partial")).distinct()
    status = (
        F.when(F.col("done"), "done")
        .when(F.col("any_valid") == 1, "staged")
        .when(F.col("any_valid") == 0, "damaged")
        .when(F.col("partial"), "downloading")
        .otherwise("pending")
    )
    return (
        listed.join(done, "chunk_name", "left").join(validity, "chunk_name", "left").join(partial, "chunk_name", "left")
        .select("crawl_id", "chunk_name", status.alias("status"), "n_paths")
    )


def chunk_status_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every listed chunk's acquisition state."""
    return chunk_status(read_table(spark, tables, "crawl_manifest"), read_table(spark, tables, "chunk_ledger"),
                        read_table(spark, tables, "staged_files"))


def crawl_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Per crawl: listed chunks and how many are done, staged, damaged, downloading and pending."""
    st = chunk_status_report(spark, tables)

    def n(s):
        return F.sum((F.col("status") == s).cast("bigint")).alias(f"n_{s}")

    return st.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_chunks"), n("done"), n("staged"), n("damaged"), n("downloading"), n("pending")
    )


def reconciled(manifest: DataFrame, ledger: DataFrame, staged: DataFrame, docs: DataFrame) -> DataFrame:
    """(chunk_name, n_docs, finding, is_staged, chunk_path) for every chunk of the ledger or the corpus."""
    pages = docs.select(base_name(F.col("file_path")).alias("chunk_name")).filter(F.col("chunk_name") != "").groupBy(
        "chunk_name").agg(F.count(F.lit(1)).alias("n_docs"))
    both = ledger_names(ledger).withColumn("recorded", F.lit(True)).join(pages, "chunk_name", "full")
    staged_names = staged_chunk_names(staged).withColumn("staged", F.lit(True))
    listed = manifest_chunks(manifest).groupBy("chunk_name").agg(F.min("chunk_path").alias("chunk_path"))
    finding = F.when(F.col("n_docs").isNull(), "no_pages").when(F.col("recorded").isNull(), "unrecorded").otherwise("ok")
    return both.join(staged_names, "chunk_name", "left").join(listed, "chunk_name", "left").select(
        "chunk_name", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), finding.alias("finding"),
        F.coalesce("staged", F.lit(False)).alias("is_staged"), "chunk_path",
    )


def ingest_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Finished chunks that left no page in the corpus, and corpus chunks that the ledger doesn't record.

    Says for each whether it can be read again from staging, and from which path it can be fetched.
    """
    names = ("crawl_manifest", "chunk_ledger", "staged_files", "crawl_docs")
    return reconciled(*[read_table(spark, tables, name) for name in names])


# Reference SQL (DuckDB dialect) for the jobs above, used as test oracles.
_TRIMMED_MANIFEST = r"""
WITH lines AS (
  SELECT crawl_id, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS chunk_path
  FROM crawl_manifest
),
chunks AS (
  SELECT crawl_id, chunk_path, regexp_extract(chunk_path, '[^/]*$') AS chunk_name, min(line_no) AS first_line_no
  FROM lines WHERE chunk_path <> '' GROUP BY 1, 2
),
names AS (
  SELECT DISTINCT regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS chunk_name FROM chunk_ledger
  WHERE regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
)
"""

MANIFEST_SCAN_SQL = _TRIMMED_MANIFEST + "SELECT crawl_id, chunk_path, chunk_name, first_line_no FROM chunks"

CHUNK_LOCATIONS_SQL = _TRIMMED_MANIFEST + """
SELECT crawl_id, chunk_path, chunk_name, 'https://archive.example.org/' || chunk_path AS chunk_url FROM chunks
"""

LEDGER_SCAN_SQL = _TRIMMED_MANIFEST + "SELECT chunk_name FROM names"

PENDING_CHUNKS_SQL = _TRIMMED_MANIFEST + """
SELECT chunk_path, chunk_name, first_line_no FROM chunks
WHERE crawl_id = 'WEBARC-2031-09' AND chunk_name NOT IN (SELECT chunk_name FROM names)
"""

BOUNDED_INTAKE_SQL = _TRIMMED_MANIFEST + """,
staged AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS chunk_name FROM staged_files WHERE suffix(path, '.wet.gz')),
room AS (SELECT 1000 - count(*) AS room FROM staged WHERE chunk_name NOT IN (SELECT chunk_name FROM names)),
cand AS (
  SELECT chunk_path, chunk_name, first_line_no, row_number() OVER (ORDER BY first_line_no) AS wave_rank
  FROM chunks
  WHERE crawl_id = 'WEBARC-2031-09' AND chunk_name NOT IN (SELECT chunk_name FROM names)
    AND chunk_name NOT IN (SELECT chunk_name FROM staged)
)
SELECT chunk_path, chunk_name, first_line_no, wave_rank FROM cand WHERE wave_rank <= (SELECT room FROM room)
"""

INGEST_RECONCILIATION_SQL = _TRIMMED_MANIFEST + """,
pages AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS chunk_name, count(*) AS n_docs FROM crawl_docs
  WHERE regexp_extract(file_path, '[^/]*$') <> '' GROUP BY 1
)
SELECT chunk_name, coalesce(n_docs, 0) AS n_docs,
  CASE WHEN n_docs IS NULL THEN 'no_pages' WHEN names.chunk_name IS NULL THEN 'unrecorded' ELSE 'ok' END AS finding,
  chunk_name IN (SELECT regexp_extract(path, '[^/]*$') FROM staged_files WHERE suffix(path, '.wet.gz')) AS is_staged,
  (SELECT min(chunk_path) FROM chunks WHERE chunks.chunk_name = coalesce(names.chunk_name, pages.chunk_name)) AS chunk_path
FROM names FULL JOIN pages USING (chunk_name)
"""


def read_manifest_text(spark: SparkSession, path: str, crawl_id: str) -> DataFrame:
    """A crawl's manifest file (plain text or ``.gz``) as raw lines ``(line_no, crawl_id, line)``.

    Line numbers increase in file order (a gzip file is read by one task, so they are
    consecutive there); they only serve to order the chunks.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.monotonically_increasing_id().alias("line_no"), F.lit(crawl_id).alias("crawl_id"), "line")


def read_ledger_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text ledger (one chunk name per line) as ``(entry_no, entry)``; a missing file gives no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "entry_no bigint, entry string")
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("entry_no"), F.col("value").alias("entry"))
