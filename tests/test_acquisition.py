import gzip
import io
import os

import pytest

from crawlsift.plans import acquisition_jobs as acq


def test_chunk_status_priorities(spark):
    manifest = spark.createDataFrame(
        [(1, "C", "p/done.wet.gz"), (2, "C", " p/staged.wet.gz\r"), (3, "C", "p/damaged.wet.gz"),
         (4, "C", "p/dl.wet.gz"), (5, "C", "p/pending.wet.gz"), (6, "C", "q/pending.wet.gz"), (7, "C", "  ")],
        "line_no bigint, crawl_id string, line string")
    ledger = spark.createDataFrame([(1, " done.wet.gz "), (2, "")], "entry_no bigint, entry string")
    staged = spark.createDataFrame(
        [("s/staged.wet.gz", gzip.compress(b"x")), ("s/damaged.wet.gz", b"xx"), ("s/dl.wet.gz.tmp", b"x"),
         ("s/done.wet.gz", b"broken")],
        "path string, content binary")
    got = {(r.chunk_name, r.status, r.n_paths) for r in acq.chunk_status(manifest, ledger, staged).collect()}
    assert got == {("done.wet.gz", "done", 1), ("staged.wet.gz", "staged", 1), ("damaged.wet.gz", "damaged", 1),
                   ("dl.wet.gz", "downloading", 1), ("pending.wet.gz", "pending", 2)}


def test_text_manifest_and_ledger(spark, tmp_path):
    manifest = tmp_path / "wet.paths.gz"
    manifest.write_bytes(gzip.compress(b"a/b/c1.wet.gz\n  a/b/c2.wet.gz \r\n\n a/b/c1.wet.gz\n"))
    lines = acq.read_manifest_text(spark, str(manifest), "C")
    chunks = sorted((r.chunk_path, r.first_line_no) for r in acq.manifest_chunks(lines).collect())
    assert chunks == [("a/b/c1.wet.gz", 0), ("a/b/c2.wet.gz", 1)]
    ledger = tmp_path / "ledger.txt"
    ledger.write_text("c1.wet.gz\n c1.wet.gz\r\n\n")
    assert [r.chunk_name for r in acq.ledger_names(acq.read_ledger_text(spark, str(ledger))).collect()] == ["c1.wet.gz"]
    assert acq.read_ledger_text(spark, str(tmp_path / "missing.txt")).count() == 0


def test_ledger_append_records_each_name_once(spark, data_dir, tmp_path):
    tables, folder = f"{data_dir}/sf0.001", str(tmp_path / "ledger")
    first = acq.ledger_append(spark, tables, folder).collect()
    new = {r.chunk_name for r in first if r.is_new}
    assert new and {r.entry for r in spark.read.parquet(folder).collect()} == new
    again = acq.ledger_append(spark, tables, folder).collect()
    assert {r.chunk_name for r in again} == {r.chunk_name for r in first} and not any(r.is_new for r in again)
    assert spark.read.parquet(folder).count() == len(new)


def test_any_partial_file_counts_as_downloading(spark):
    manifest = spark.createDataFrame([(1, "c", "a/part-1.gz")], "line_no bigint, crawl_id string, line string")
    ledger = spark.createDataFrame([], "entry_no bigint, entry string")
    staged = spark.createDataFrame([("s/part-1.gz.tmp", b"")], "path string, content binary")
    assert acq.chunk_status(manifest, ledger, staged).first().status == "downloading"
