"""Lookups return every stored capture and read little else."""

import datetime as dt
from collections import Counter

from crawlsift.plans.lookup_jobs import lookup, write_for_lookup
from crawlsift.sources.tables import CRAWL_DOCS

T0 = dt.datetime(2031, 3, 1)


def rows_read(frame):
    """Rows that the scan of a finished query gave out, which are those of the row groups it read."""
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup(spark, tmp_path):
    rows = [(f"https://a{i % 5000}.test/?q=%20{i}", f"text {i} " * 20, "f", T0 + dt.timedelta(hours=i % 7), ["de", None, ""][i % 3]) for i in range(20_000)]
    rows += [("https://hub.test/", f"capture {i}", "f", T0, "de") for i in range(3000)] + [rows[5], rows[5]]
    path = str(tmp_path / "by-url")
    write_for_lookup(spark.createDataFrame(rows, CRAWL_DOCS), path, 5000, 64 << 10)
    ask = lambda urls: lookup(spark, path, spark.createDataFrame([(u,) for u in urls], "url string"))

    few = [rows[5][0], rows[5][0], rows[77][0], rows[5][0].upper(), rows[77][0] + "/", "https://b.test/"]
    found = ask(few)
    assert Counter(map(tuple, found.collect())) == Counter(r for r in rows if r[0] in few)
    assert rows_read(found) < len(rows) / 10

    many = {r[0] for r in rows[:300]} | {"https://hub.test/"}
    assert Counter(map(tuple, ask(many).collect())) == Counter(r for r in rows if r[0] in many)
    assert ask([]).count() == 0


def test_an_empty_corpus(spark, tmp_path):
    write_for_lookup(spark.createDataFrame([], CRAWL_DOCS), str(tmp_path / "none"))
    assert lookup(spark, str(tmp_path / "none"), spark.createDataFrame([("u",)], "url string")).count() == 0
