import os
from crawlsift.operators import dedup
from crawlsift.operators.similarity import set_similarity_join
from crawlsift.plans import dedup_jobs
from crawlsift.sources.tables import read_table


def test_minhash_pairs_are_true_pairs_with_high_recall(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    approx = {(r.language, r.url_a, r.url_b): r.distance
              for r in dedup_jobs.minhash_candidate_pairs(spark, tables).collect()}
    rows = dedup.bucket_rows(read_table(spark, tables, "crawl_docs"))
    exact_join = set_similarity_join(rows.filter("linkable").select("g", "url", "elems"), 0.1)
    exact = {(r.g[1:] if r.g else None, r.url_a, r.url_b): r.distance
             for r in dedup.vertex_pairs(exact_join).collect()}
    assert set(approx) <= set(exact)
    assert all(abs(approx[k] - exact[k]) < 1e-12 for k in approx)
    assert len(approx) >= 0.999 * len(exact)


def test_feature_and_signature_jobs(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    feats = dedup_jobs.hashed_term_frequencies(spark, tables).collect()
    sigs = dedup_jobs.minhash_signatures(spark, tables).collect()
    assert len(feats) == len(sigs)
    assert sum(len(f.features) == 0 for f in feats) == sum(s.signature is None for s in sigs)
    for s in sigs:
        if s.signature is not None:
            assert len(s.signature) == 5 and all(0 <= v < 2038074743 for v in s.signature)
