import gzip

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlsift.functions import warc
from crawlsift.sources import archives


def _rec(head: str, body: bytes = b"") -> bytes:
    return head.encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


def _page(url, text, wtype="conversion"):
    body = text.encode("utf-8")
    return _rec(f"WARC/1.0\r\nWARC-Type: {wtype}\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(body)}", body)


def _parse(raw: bytes):
    return list(warc.parse_records(gzip.compress(raw)))


def test_multibyte_payload_then_next_record():
    recs = _parse(_page("u1", "Привет 😀 мир") + _page("u2", "next"))
    assert [(r.url, r.text) for r in recs] == [("u1", "Привет 😀 мир"), ("u2", "next")]


def test_member_per_record_equals_single_member():
    rows = [("conversion", "u1", "a"), ("conversion", "u2", "Grüße")]
    one = [(r.url, r.text) for r in warc.parse_records(warc.build_archive(rows))]
    many = [(r.url, r.text) for r in warc.parse_records(warc.build_archive(rows, member_per_record=True))]
    assert one == many


def test_payload_holding_a_record_line_is_one_record():
    recs = _parse(_page("u1", "x\r\nWARC/1.0\r\nWARC-Type: conversion\r\n") + _page("u2", "y"))
    assert [r.url for r in recs] == ["u1", "u2"]


def test_a_length_of_thousands_of_digits_reads_to_the_end():
    # lengths made up for this test
    for length, text in (("9" * 5000, "rest"), ("-" + "9" * 5000, ""), ("+" + "0" * 5000 + "2", "re")):
        recs = _parse(f"WARC/1.0\r\nWARC-Target-URI: u\r\nContent-Length: {length}\r\n\r\nrest".encode())
        assert [(r.length_ok, r.text) for r in recs] == [(True, text)]


def test_missing_uri_and_types():
    raw = (_page("u1", "a") + _rec("WARC/1.0\r\nWARC-Type: conversion\r\nContent-Length: 1", b"b")
           + _page("u3", "c", "WARCINFO") + _page("u4", "d", "response"))
    recs = _parse(raw)
    assert [r.record_no for r in recs] == [1, 2, 3, 4]
    assert [(r.url, r.warc_type) for r in recs] == [("u1", "conversion"), ("", "conversion"),
                                                    ("u3", "WARCINFO"), ("u4", "response")]


def test_lengths_missing_zero_negative_non_numeric_and_short():
    raw = (_rec("WARC/1.0\r\nWARC-Target-URI: u1")
           + _rec("WARC/1.0\r\nWARC-Target-URI: u2\r\nContent-Length: 0")
           + _rec("WARC/1.0\r\nWARC-Target-URI: u3\r\nContent-Length: -5")
           + _rec("WARC/1.0\r\nWARC-Target-URI: u4\r\nContent-Length: 4O96", b"zz")
           + _rec("WARC/1.0\r\nWARC-Target-URI: u5\r\nContent-Length: +3", b"abc")
           + "WARC/1.0\r\nWARC-Target-URI: u6\r\nContent-Length: 100\r\n\r\nshort".encode())
    recs = _parse(raw)
    assert [(r.url, r.length_ok, r.text) for r in recs] == [
        ("u1", True, ""), ("u2", True, ""), ("u3", True, ""), ("u4", False, None),
        ("u5", True, "abc"), ("u6", True, "short")]


def test_headers_case_duplicates_colons_and_bad_lines():
    raw = _rec("WARC/1.0\r\n  WARC-TYPE :  conversion \r\nwarc-target-uri: http://a.test:80/x\r\n"
               "no colon here\r\n: leading colon\r\nX-Dup: one\r\nx-dup: two\r\nContent-Length: 1", b"q")
    rec = _parse(raw)[0]
    assert rec.headers == {"warc-type": "conversion", "warc-target-uri": "http://a.test:80/x",
                           "x-dup": "two", "content-length": "1"}


def test_cr_only_and_lf_only_line_ends():
    raw = b"WARC/1.0\rWARC-Target-URI: u1\rContent-Length: 2\r\rhi\n\nWARC/1.0\nWARC-Target-URI: u2\n\n"
    recs = _parse(raw)
    assert [(r.url, r.text) for r in recs] == [("u1", "hi"), ("u2", "")]


def test_invalid_utf8_is_replaced():
    # invalid UTF-8 bytes made up for this test
    body = b"ok\xff\xfeend"
    raw = _rec(f"WARC/1.0\r\nWARC-Target-URI: u\r\nContent-Length: {len(body)}", body)
    assert _parse(raw)[0].text == "ok��end"


def test_validation():
    # damaged gzip data below is made up for this test
    good = gzip.compress(b"abc")
    assert warc.validate(good) is None
    assert warc.validate(good + good) is None
    assert warc.validate(good[:-3]) is not None
    assert warc.validate(good + b"junk") is not None
    assert warc.validate(b"<html>error</html>") is not None
    assert warc.validate(b"") is not None
    broken_crc = bytearray(good)
    broken_crc[-6] ^= 0xFF
    assert warc.validate(bytes(broken_crc)) is not None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_any_unicode_text_round_trips(texts):
    rows = [("conversion", f"https://h.test/{i}", t) for i, t in enumerate(texts)]
    back = [r.text for r in warc.parse_records(warc.build_archive(rows)) if r.warc_type == "conversion"]
    assert back == [t.encode("utf-8", "surrogatepass").decode("utf-8", "replace") for t in texts]


def test_spark_records_and_quarantine(spark):
    # archives made up for this test: one good, one with a non-numeric length, one truncated
    good = warc.build_archive([("conversion", "u1", "Ελληνικά"), ("response", "u2", "b")])
    bad_len = gzip.compress(_rec("WARC/1.0\r\nWARC-Target-URI: u3\r\nContent-Length: x"))
    truncated = good[:-10]
    rows = [("s/a.wet.gz", good), ("s/b.wet.gz", bad_len), ("s/c.wet.gz", truncated),
            ("s/d.wet.gz.tmp", good), ("s/e.txt", good)]
    staged = spark.createDataFrame(rows, "path string, content binary").withColumn(
        "modification_time", F.current_timestamp()).withColumn("length", F.length("content").cast("bigint"))
    recs = archives.archive_records(staged)
    pages = sorted(tuple(r) for r in archives.pages(recs).select("file_path", "record_no", "url", "raw_text").collect())
    assert pages == [("s/a.wet.gz", 2, "u1", "Ελληνικά"), ("s/a.wet.gz", 3, "u2", "b")]
    q = sorted((r.file_path, r.record_no) for r in archives.quarantine(recs).collect())
    assert q == [("s/b.wet.gz", 1), ("s/c.wet.gz", None)]
    valid = {r.path: r.is_valid for r in archives.validate_archives(staged).collect()}
    assert valid == {"s/a.wet.gz": True, "s/b.wet.gz": True, "s/c.wet.gz": False,
                     "s/d.wet.gz.tmp": True, "s/e.txt": True}


def test_strict_mode_fails_on_damage(spark):
    import pytest

    # a truncated archive, made up for this test
    truncated = warc.build_archive([("conversion", "u1", "text")])[:-10]
    staged = spark.createDataFrame([("s/a.wet.gz", truncated)], "path string, content binary")
    assert archives.quarantine(archives.archive_records(staged)).count() == 1
    with pytest.raises(Exception, match="ArchiveError"):
        archives.archive_records(staged, strict=True).count()


def test_quarantine_summary(spark, data_dir):
    import os

    from crawlsift.plans.archive_jobs import quarantine_summary, wet_parse_quarantine

    tables = os.path.join(data_dir, "sf0.01")
    detail = wet_parse_quarantine(spark, tables).collect()
    summary = {r.reason_kind: (r.n_files, r.n_records) for r in quarantine_summary(spark, tables).collect()}
    damaged = [r for r in detail if r.record_no is None]
    bad_records = [r for r in detail if r.record_no is not None]
    if damaged:
        assert summary["damaged archive"] == (len(damaged), 0)
    if bad_records:
        assert summary["non-numeric length"] == (len({r.file_path for r in bad_records}), len(bad_records))
