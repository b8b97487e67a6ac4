"""Hot keys stay linear: a hub url and a copy group, each a third of all rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from brute import clusters
from crawlsift import session
from crawlsift.operators import dedup, similarity
from crawlsift.operators.similarity import candidate_pairs, collapse_sets, exact_keys, prefix_keys, set_similarity_join
from crawlsift.plans import dedup_jobs
from crawlsift.sources.tables import CRAWL_DOCS

T0 = dt.datetime(2031, 3, 1)


def _rows(n=300, seed=5):
    rng = random.Random(seed)
    vocab = [f"t{i}" for i in range(400)]
    base = vocab[:40]
    rows = []
    for i in range(n):
        # the hub url: the same page captured again and again with one changing word
        rows.append(("https://hub.test/news", " ".join(base + [f"edit{i}"]), "f1", T0 + dt.timedelta(seconds=i), "de"))
        # a copy group: one text under many urls
        rows.append((f"https://copy{i:04d}.test/", " ".join(base), "f2", T0, "de"))
        rows.append((f"https://other{i:04d}.test/", " ".join(rng.sample(vocab, 25)), "f3", T0, "de"))
    return rows


def _n_candidates(spark, rows):
    docs = spark.createDataFrame(rows, CRAWL_DOCS)
    prepared = dedup.token_rows(docs).filter("linkable").select("g", "url", "elems")
    _, sets = collapse_sets(prepared)
    return candidate_pairs(prefix_keys(sets, 0.1), 0.1).count()


def test_candidates_stay_linear_and_result_is_exact(spark):
    rows = _rows()
    filler = [r for r in rows if "other" in r[0]]
    # hub versions never pair with each other and the copies are one set, so the hot
    # two thirds add at most a linear number of candidates to the filler's own
    assert _n_candidates(spark, rows) <= _n_candidates(spark, filler) + 2 * len(rows)
    docs = spark.createDataFrame(rows, CRAWL_DOCS)
    got = sorted(((r.component_id, r.url, r.raw_text, r.file_path, r.processed_at, r.language, tuple(r.all_urls))
                  for r in dedup.near_duplicate_removal(docs).collect()), key=repr)
    assert got == clusters(rows)


def test_chunked_postings_are_bounded(spark):
    rows = _rows(200)
    docs = spark.createDataFrame(rows, CRAWL_DOCS)
    prepared = dedup.token_rows(docs).filter("linkable").select("g", "url", "elems")
    _, sets = collapse_sets(prepared)
    keys = prefix_keys(sets, 0.1)
    small = candidate_pairs(keys, 0.1, chunk_size=16)
    large = candidate_pairs(keys, 0.1, chunk_size=100000)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    hub_keys = keys.filter(F.col("owner") == "uhttps://hub.test/news").groupBy("key").count()
    assert hub_keys.agg(F.max("count")).first()[0] == 200


def test_join_at_a_hub_url_is_split(spark):
    graph = dedup.token_graph(spark.createDataFrame(_rows(), CRAWL_DOCS).repartition(8))
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        clustered = graph.clustered()
        assert len(clustered.collect()) == 900
        assert "skew=true" in clustered._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_near_copy_group_costs_linear_round_one(spark):
    from crawlsift.operators.similarity import leader_pairs

    base = [f"w{i}" for i in range(40)]
    # one page copied under many urls, each copy with one word of its own
    rows = [(f"https://site{i:04d}.test/", " ".join(base + [f"own{i}"]), "f", T0, "de") for i in range(150)]
    rows += [("https://lone.test/", "nothing in common here", "f", T0, "de")]
    docs = spark.createDataFrame(rows, CRAWL_DOCS)
    prepared = dedup.token_rows(docs).filter("linkable").select("g", "url", "elems")
    _, sets = collapse_sets(prepared)
    keys = prefix_keys(sets, 0.1)
    assert leader_pairs(keys, 0.1).count() <= 2 * 151
    graph = dedup.build_graph(dedup.token_rows(docs), 0.1)
    got = sorted(((r.component_id, r.url, r.raw_text, r.file_path, r.processed_at, r.language, tuple(r.all_urls))
                  for r in dedup.survivors(graph).collect()), key=repr)
    assert got == clusters(rows)



def test_degrees_without_pairs(spark):
    rows = _rows(60)
    # a url with several texts, one of them shared, and a text that only it holds
    rows += [("https://mixed.test/", rows[i][1] + more, "f", T0, "de") for i in (0, 1) for more in ("", " tail")]
    sj = dedup.token_graph_join(spark.createDataFrame(rows, CRAWL_DOCS))
    pairs = dedup.vertex_pairs(sj).collect()
    want = {}
    for p in pairs:
        for url in (p.url_a, p.url_b):
            degree, nearest = want.get(url, (0, 1.0))
            want[url] = (degree + 1, min(nearest, p.distance))
    assert {r.url: (r.degree, r.min_distance) for r in dedup.vertex_degrees(sj).collect()} == want


@pytest.mark.parametrize("threshold", [0.05, 0.1, 0.15])
def test_parts_find_every_similar_pair(spark, threshold):
    rng = random.Random(3)
    sets = {}
    for n in [*range(1, 45), 90, 151]:
        base = rng.sample(range(400), n)
        sets[f"u{n}"] = set(base)
        for k in range(4):  # up to about as different as the threshold allows
            changed = rng.randint(0, max(1, round(n * threshold)))
            sets[f"u{n}-{k}"] = set(base[changed * k // 3:]) | {f"{n}.{i}" for i in range(changed - changed * k // 3)}
    rows = [("=de", url, sorted(map(str, s))) for url, s in sets.items() if s]
    join = set_similarity_join(spark.createDataFrame(rows, "g string, url string, elems array<string>"), threshold)
    found = {(r.url_a, r.url_b) for r in dedup.vertex_pairs(join).collect()}
    want = {(a, b) for _, a, x in rows for _, b, y in rows if a < b and 1 - len({*x} & {*y}) / len({*x} | {*y}) < threshold}
    assert len(want) > 50 and found == want


def _small_vocabulary():
    """Unrelated texts from few words, and a near copy of every tenth."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = rng.sample(range(300), 60)
        rows.append((f"https://page{i:03d}.test/", " ".join(map(str, words)), "f", T0, "de"))
        if i % 10 == 0:
            rows.append((f"https://copy{i:03d}.test/", " ".join(map(str, words[1:])), "f", T0, "de"))
    return rows


def test_small_vocabulary_gives_few_candidates(spark):
    rows = _small_vocabulary()
    prepared = dedup.token_rows(spark.createDataFrame(rows, CRAWL_DOCS)).select("g", "url", "elems")
    _, sets = collapse_sets(prepared)
    assert 40 <= candidate_pairs(exact_keys(sets, 0.1), 0.1).count() <= 80


@pytest.mark.parametrize("job", [
    dedup_jobs.similarity_join,
    dedup_jobs.cluster_members,
    dedup_jobs.dedup_savings_by_batch,
    dedup_jobs.cluster_urls,
    dedup_jobs.cluster_size_histogram,
    dedup_jobs.survivor_distance,
    dedup_jobs.pair_edges,
    dedup_jobs.near_duplicate_removal,
    dedup_jobs.edge_vertices,
    dedup_jobs.earliest_per_cluster,
    dedup_jobs.duplicate_graph,
    dedup_jobs.duplicate_cluster_report,
    dedup_jobs.attach_cluster_urls,
    dedup_jobs.assign_components,
])
def test_jobs_compare_few_pairs(spark, tmp_path, monkeypatch, job):
    compared, verify = [], similarity.verify_pairs

    def counted(pairs, sets, threshold):
        compared.append(pairs.count())
        return verify(pairs, sets, threshold)

    monkeypatch.setattr(similarity, "verify_pairs", counted)
    monkeypatch.setattr(dedup, "verify_pairs", counted)
    rows = _small_vocabulary()
    spark.createDataFrame(rows, CRAWL_DOCS).write.parquet(f"{tmp_path}/crawl_docs.parquet")
    assert job(spark, str(tmp_path)).count() > 0
    assert 0 < sum(compared) <= len(rows)


@pytest.mark.parametrize(("job", "most"), [(dedup_jobs.cluster_members, 0), (dedup_jobs.dedup_savings_by_batch, 0), (dedup_jobs.survivor_distance, 80)])
def test_only_texts_of_shared_clusters_are_stored(spark, tmp_path, monkeypatch, job, most):
    stored, materialize = [], dedup.materialize

    def counted(rows, name):
        table = materialize(rows, name)
        stored.append(table.count() if "raw_text" in table.columns else 0)
        return table

    monkeypatch.setattr(dedup, "materialize", counted)
    spark.createDataFrame(_small_vocabulary(), CRAWL_DOCS).write.parquet(f"{tmp_path}/crawl_docs.parquet")
    assert job(spark, str(tmp_path)).count() > 0
    assert sum(stored) == most


def test_only_texts_of_shared_clusters_are_dealt_out(spark):
    rows = _small_vocabulary()
    alone, others = dedup.token_graph(spark.createDataFrame(rows, CRAWL_DOCS)).lone_rows()
    assert (alone.count(), others.rows.count()) == (360, 80)
    assert "Exchange hashpartitioning(url" not in alone._jdf.queryExecution().executedPlan().toString()


def test_elements_are_stored_once(spark):
    before = set(session._MADE)
    collapse_sets(dedup.token_rows(spark.createDataFrame(_rows(60), CRAWL_DOCS)).select("g", "url", "elems"))
    stored = [spark.read.parquet(path) for path in session._MADE - before]
    assert sum("elems" in table.columns for table in stored) == 1


@pytest.mark.parametrize(("job", "most"), [
    (dedup_jobs.assign_components, 0),
    (dedup_jobs.attach_cluster_urls, 0),
    (dedup_jobs.duplicate_cluster_report, 0),
    (dedup_jobs.duplicate_graph, 1),
    (dedup_jobs.edge_vertices, 1),
    (dedup_jobs.pair_edges, 1),
    (dedup_jobs.cluster_size_histogram, 0),
    (dedup_jobs.cluster_urls, 0),
    (dedup_jobs.dedup_savings_by_batch, 0),
])
def test_tables_of_elements_do_not_pile_up(spark, tmp_path, monkeypatch, job, most):
    """Those of all documents: while pairs are compared, only one is there, and no more than ``most`` stay."""
    before, during, verify = set(session._MADE), [], similarity.verify_pairs

    def whole():
        tables = [spark.read.parquet(path) for path in session._MADE - before]
        return sum("elems" in table.columns and table.count() >= 400 for table in tables)

    def watched(pairs, sets, threshold):
        during.append(whole())
        return verify(pairs, sets, threshold)

    monkeypatch.setattr(similarity, "verify_pairs", watched)
    monkeypatch.setattr(dedup, "verify_pairs", watched)
    spark.createDataFrame(_small_vocabulary(), CRAWL_DOCS).write.parquet(f"{tmp_path}/crawl_docs.parquet")
    assert job(spark, str(tmp_path)).count() > 0
    assert max(during) == 1 and whole() <= most
