"""Work tables go once the job that wrote them is done, and only then."""

import datetime as dt

import pytest

from crawlsift.operators import dedup
from crawlsift.session import keep, materialize, path_exists, temporary_tables
from crawlsift.session import _MADE as written
from crawlsift.sources.tables import CRAWL_DOCS


def test_tables_go_with_their_block_also_after_a_failure(spark):
    outer = []
    with pytest.raises(ValueError):
        with temporary_tables():
            with temporary_tables():
                gone = materialize(spark.range(3), "gone")
                outer.append(keep(materialize(spark.range(3), "kept")))
            assert not path_exists(spark, gone._crawlsift_path)
            assert outer[0].count() == 3
            raise ValueError
    assert not path_exists(spark, outer[0]._crawlsift_path)


def test_clustering_leaves_only_its_labels(spark):
    at = dt.datetime(2031, 3, 1)
    docs = spark.createDataFrame([(f"https://a{i}.test/", "one two three", "f", at, "de") for i in range(4)], CRAWL_DOCS)
    before = set(written)
    graph = dedup.token_graph(docs)
    assert len(written - before) == 1
    assert {r.component_id for r in graph.vertex_labels.collect()} == {"https://a0.test/"}
