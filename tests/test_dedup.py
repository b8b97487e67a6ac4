import datetime as dt
import os

import pytest

from brute import clusters
from crawlsift.operators import dedup
from crawlsift.sources.tables import CRAWL_DOCS, read_table

T0 = dt.datetime(2031, 3, 1)


def _docs(spark, rows):
    return spark.createDataFrame(rows, CRAWL_DOCS)


def _survivors(spark, rows, threshold=0.1):
    out = dedup.near_duplicate_removal(_docs(spark, rows), threshold).collect()
    return sorted(((r.component_id, r.url, r.raw_text, r.file_path, r.processed_at, r.language, tuple(r.all_urls))
                   for r in out), key=repr)


def _row(url, text, lang="de", t=0, f="f1"):
    return (url, text, f, T0 + dt.timedelta(seconds=t), lang)


WORDS = [f"w{i}" for i in range(30)]


def test_unrelated_documents_all_survive(spark):
    rows = [_row("a", "x y z"), _row("b", "p q r"), _row("c", "k l m")]
    assert len(_survivors(spark, rows)) == 3


def test_chain_forms_one_cluster(spark):
    base = WORDS[:20]
    a = " ".join(base)
    b = " ".join(base[:19] + ["n1"])
    c = " ".join(base[:18] + ["n1", "n2"])
    rows = [_row("a", a), _row("b", b, t=1), _row("c", c, t=2)]
    out = _survivors(spark, rows, threshold=0.1)
    assert len(out) == 1 and out[0][6] == ("a", "b", "c")
    assert out == clusters(rows, 0.1)


def test_same_text_two_languages_two_survivors(spark):
    rows = [_row("a", "one two three", "de"), _row("b", "one two three", "en")]
    assert len(_survivors(spark, rows)) == 2


def test_url_twice_lists_it_twice(spark):
    rows = [_row("a", "one two three"), _row("a", "four five six", t=5), _row("b", "one two three", t=3)]
    out = _survivors(spark, rows)
    assert out == [("a", "a", "one two three", "f1", T0, "de", ("a", "a", "b"))]


def test_ties_on_time_keep_lowest_url(spark):
    rows = [_row("z", "same words here"), _row("m", "same words here"), _row("q", "same words here")]
    out = _survivors(spark, rows)
    assert out[0][1] == "m" and out[0][0] == "m"


def test_nulls_blank_and_empty_inputs(spark):
    rows = [_row("a", None), _row("b", "   "), _row("c", "", None), _row("d", None, None),
            _row("e", "text here", None), _row("f", "text here", None)]
    out = _survivors(spark, rows)
    assert out == clusters(rows)
    assert sum(len(r[6]) for r in out) == len(rows)
    assert _survivors(spark, []) == []


def test_strict_threshold_and_rounding(spark):
    four = _row("a", "a b c d")
    three = _row("b", "a b c")
    assert len(_survivors(spark, [four, three], threshold=0.25)) == 2
    nine = " ".join(WORDS[:9])
    ten = " ".join(WORDS[:10])
    assert len(_survivors(spark, [_row("a", nine), _row("b", ten)], threshold=0.1)) == 1
    assert len(_survivors(spark, [_row("a", "a b c d"), _row("b", "d d c b a")])) == 1


def test_hot_url_with_many_versions(spark):
    rows = [_row("hub", " ".join(WORDS[:25] + [f"v{i}"]), t=i) for i in range(40)]
    rows += [_row("copy", " ".join(WORDS[:25] + ["v7"]), t=99), _row("other", "unrelated text entirely")]
    assert _survivors(spark, rows) == clusters(rows)


def test_matches_brute_force_on_small_table(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "crawl_docs")
    rows = [tuple(r) for r in docs.collect()]
    got = sorted(((r.component_id, r.url, r.raw_text, r.file_path, r.processed_at, r.language, tuple(r.all_urls))
                  for r in dedup.near_duplicate_removal(docs).collect()), key=repr)
    assert got == clusters(rows)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_other_thresholds_match_brute_force(spark, data_dir, threshold):
    docs = read_table(spark, os.path.join(data_dir, "odd"), "crawl_docs").limit(120)
    rows = [tuple(r) for r in docs.collect()]
    docs = _docs(spark, rows)
    got = sorted(((r.component_id, r.url, r.raw_text, r.file_path, r.processed_at, r.language, tuple(r.all_urls))
                  for r in dedup.near_duplicate_removal(docs, threshold).collect()), key=repr)
    assert got == clusters(rows, threshold)


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "crawl_docs")
    a = sorted(map(tuple, dedup.near_duplicate_removal(docs).collect()), key=repr)
    b = sorted(map(tuple, dedup.near_duplicate_removal(docs.repartition(7).orderBy("raw_text")).collect()), key=repr)
    assert a == b


def test_idempotent(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "crawl_docs")
    once = dedup.near_duplicate_removal(docs).drop("component_id", "all_urls")
    twice = dedup.near_duplicate_removal(once).drop("component_id", "all_urls")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
