"""Totals from merged summaries lie within their stated error, also after very many merges."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

from brute import tokens
from crawlsift.plans.sketch_jobs import add_summaries, totals_by_day
from crawlsift.sources.tables import CRAWL_DOCS

T0 = dt.datetime(2031, 3, 1)


def test_totals(spark, tmp_path):
    rng = random.Random(7)
    rows = [(f"https://a{rng.randrange(9000)}.test/", "w " * int(rng.paretovariate(0.7)) if i % 50 else None, "f", T0 + dt.timedelta(hours=rng.randrange(60)), rng.choice(["de", "de", "de", None])) for i in range(20_000)]
    rows += [("https://one.test/", "  two words ", "f", T0 + dt.timedelta(days=2, hours=3), "")] * 2
    folder = str(tmp_path / "summaries")
    docs = spark.createDataFrame(rows, CRAWL_DOCS)
    add_summaries(docs, folder)
    add_summaries(docs.filter("hour(processed_at) = 5"), folder)  # batches that come again
    found = {(r.language, r.day): r for r in totals_by_day(spark, folder).collect()}
    assert set(found) == {(r[4], r[3].date()) for r in rows}
    for (language, day), r in found.items():
        before = [row for row in rows if row[4] == language and row[3].date() <= day]
        urls = len({row[0] for row in before})
        assert r.n_docs == len(before) and abs(r.n_urls - urls) <= max(1, 0.05 * urls)
        sizes = sorted(sum(t != "" for t in tokens(row[1])) for row in before)
        for q, value in ((0.5, r.median_tokens), (0.95, r.p95_tokens)):
            assert value in sizes and bisect_right(sizes, value) >= (q - 0.02) * len(sizes) and bisect_left(sizes, value) <= (q + 0.02) * len(sizes)
