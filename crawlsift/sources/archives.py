"""Staged crawl archives as DataFrames: file scan, validation and record rows.

A staged file row is ``(path, modification_time, length, content)``, as Spark's
``binaryFile`` source gives it. Parsing runs in ``mapInArrow`` tasks (gzip and the
record framing have no SQL form); every later step is ordinary DataFrame work.
Only ``path`` and ``content`` cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.functions import warc
from crawlsift.session import ship_package, spread

ARCHIVE_SUFFIX = ".wet.gz"
PARTIAL_SUFFIX = ".tmp"

VALIDITY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_error", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("warc_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("content_length", T.StringType()),
    T.StructField("length_ok", T.BooleanType()),
    T.StructField("raw_text", T.StringType()),
])

_ARROW_RECORDS = pa.schema([
    ("file_path", pa.string()), ("file_error", pa.string()), ("record_no", pa.int64()),
    ("headers", pa.map_(pa.string(), pa.string())), ("warc_type", pa.string()), ("url", pa.string()),
    ("content_length", pa.string()), ("length_ok", pa.bool_()), ("raw_text", pa.large_string()),
])

# Flush parsed rows to Spark once a batch holds this many rows or text bytes.
_MAX_ROWS = 4096
_MAX_TEXT_BYTES = 32 << 20


def read_staging(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files of a staging folder as ``(path, modification_time, length, content)``."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def finished_archives(staged: DataFrame) -> DataFrame:
    """Staged files whose name ends in ``.wet.gz`` (so partial ``.tmp`` downloads are hidden)."""
    return staged.filter(F.col("path").endswith(ARCHIVE_SUFFIX))


def _validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        errors = [warc.validate(contents[i].as_py()) for i in range(len(paths))]
        yield pa.RecordBatch.from_pydict(
            {"path": paths, "is_valid": [e is None for e in errors], "error": errors},
            schema=pa.schema([("path", pa.string()), ("is_valid", pa.bool_()), ("error", pa.string())]),
        )


def validate_archives(staged: DataFrame) -> DataFrame:
    """(path, is_valid, error): whether each file is complete gzip data."""
    ship_package(staged.sparkSession)
    return spread(staged.select("path", "content")).mapInArrow(_validate_batches, VALIDITY_SCHEMA)


def _record_batches(with_text: bool, strict: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cols = {f.name: [] for f in _ARROW_RECORDS}
        size = 0

        def flush():
            out = pa.RecordBatch.from_pydict(cols, schema=_ARROW_RECORDS)
            for v in cols.values():
                v.clear()
            return out

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                content = contents[i].as_py()
                error = warc.validate(content)
                if error is not None and strict:
                    raise warc.ArchiveError(f"{path}: {error}")
                if error is not None:
                    for name, value in (("file_path", path), ("file_error", error)):
                        cols[name].append(value)
                    for name in ("record_no", "headers", "warc_type", "url", "content_length",
                                 "length_ok", "raw_text"):
                        cols[name].append(None)
                    continue
                cols["file_path"].append(path)
                for name in ("file_error", "record_no", "headers", "warc_type", "url", "content_length",
                             "length_ok", "raw_text"):
                    cols[name].append(None)
                for rec in warc.parse_records(content, with_text=with_text, strict=strict):
                    cols["file_path"].append(path)
                    cols["file_error"].append(None)
                    cols["record_no"].append(rec.record_no)
                    cols["headers"].append(list(rec.headers.items()))
                    cols["warc_type"].append(rec.warc_type)
                    cols["url"].append(rec.url)
                    cols["content_length"].append(rec.content_length)
                    cols["length_ok"].append(rec.length_ok)
                    cols["raw_text"].append(rec.text)
                    size += len(rec.text) if rec.text else 0
                    if len(cols["file_path"]) >= _MAX_ROWS or size >= _MAX_TEXT_BYTES:
                        yield flush()
                        size = 0
                content = None
        if cols["file_path"]:
            yield flush()

    return run


def archive_records(staged: DataFrame, with_text: bool = True, strict: bool = False, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Every record of every file whose name ends in ``suffix``, plus one status row per file.

    A file that inflates completely gives a status row (``record_no`` and
    ``file_error`` null) and one row per record; a file that does not gives only a
    status row with ``file_error`` set. ``raw_text`` is null when ``with_text`` is
    false or the record's length is not numeric. With ``strict`` the job fails on the
    first damaged file or non-numeric length instead.
    """
    ship_package(staged.sparkSession)
    return spread(staged.filter(F.col("path").endswith(suffix)).select("path", "content")).mapInArrow(
        _record_batches(with_text, strict), RECORD_SCHEMA
    )


def is_page(records: DataFrame) -> F.Column:
    """A record becomes a page unless it is an archive-info record or has no target URI."""
    return (F.lower(F.col("warc_type")) != F.lit("warcinfo")) & (F.col("url") != F.lit(""))


def parsed_records(records: DataFrame) -> DataFrame:
    """Record rows of files that inflated completely."""
    return records.filter(F.col("file_error").isNull() & F.col("record_no").isNotNull())


def complete_files(records: DataFrame) -> DataFrame:
    """Paths (``file_path``) of the files that inflated completely."""
    return records.filter(F.col("file_error").isNull() & F.col("record_no").isNull()).select("file_path")


def pages(records: DataFrame, record_types: list[str] | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Page rows: file_path, record_no, warc_type, url, raw_text (and any ``extra`` columns).

    Every type except archive-info becomes a page by default; ``record_types``
    (lower-case names such as ``["conversion"]``) narrows that to the listed types.
    """
    keep = is_page(records) & F.col("length_ok")
    if record_types is not None:
        keep = keep & F.lower(F.col("warc_type")).isin(list(record_types))
    return parsed_records(records).filter(keep).select(
        "file_path", "record_no", "warc_type", "url", "raw_text", *extra
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Damaged files (record_no null) and records with a non-numeric length: file_path, record_no, reason."""
    bad_files = records.filter(F.col("file_error").isNotNull()).select(
        "file_path", F.lit(None).cast("bigint").alias("record_no"),
        F.concat(F.lit("archive does not inflate completely: "), F.col("file_error")).alias("reason"),
    )
    bad_records = parsed_records(records).filter(~F.col("length_ok")).select(
        "file_path", "record_no",
        F.concat(F.lit("non-numeric Content-Length: "), F.col("content_length")).alias("reason"),
    )
    return bad_files.unionByName(bad_records)
