"""Each job with reference SQL returns exactly what the SQL returns, on sf0.01 and on the odd tables."""

import os

import pytest

import compare
from crawlsift.plans import acquisition_jobs as acq
from crawlsift.plans import corpus_jobs as cj
from crawlsift.plans import dedup_jobs as dj
from crawlsift.plans import dedup_sql as ds
from crawlsift.plans import lookup_jobs as lj

CASES = [
    (cj.language_filter, cj.LANGUAGE_FILTER_SQL), (cj.language_counts, cj.LANGUAGE_COUNTS_SQL),
    (cj.batch_row_count, cj.BATCH_ROW_COUNT_SQL), (cj.batch_files, cj.BATCH_FILES_SQL),
    (cj.distinct_languages, cj.DISTINCT_LANGUAGES_SQL), (cj.language_slice, cj.LANGUAGE_SLICE_SQL),
    (cj.language_share_by_chunk, cj.LANGUAGE_SHARE_BY_CHUNK_SQL), (cj.null_fill, cj.NULL_FILL_SQL),
    (cj.corpus_replay_repair, cj.CORPUS_REPLAY_REPAIR_SQL), (cj.output_preview, cj.OUTPUT_PREVIEW_SQL),
    (cj.url_repeat_report, cj.URL_REPEAT_REPORT_SQL), (cj.page_history, cj.PAGE_HISTORY_SQL), (cj.tokenize_docs, cj.TOKENIZE_SQL),
    (cj.token_count, cj.TOKEN_COUNT_SQL), (cj.token_frequencies, cj.TOKEN_FREQUENCIES_SQL),
    (cj.top_tokens_per_language, cj.TOP_TOKENS_PER_LANGUAGE_SQL),
    (cj.collocations, cj.COLLOCATIONS_SQL), (cj.corpus_language_report, cj.CORPUS_LANGUAGE_REPORT_SQL), (cj.counts_scan, cj.COUNTS_SCAN_SQL),
    (cj.language_totals, cj.LANGUAGE_TOTALS_SQL),
    (acq.manifest_scan, acq.MANIFEST_SCAN_SQL), (acq.chunk_locations, acq.CHUNK_LOCATIONS_SQL),
    (acq.ledger_scan, acq.LEDGER_SCAN_SQL), (acq.pending_chunks, acq.PENDING_CHUNKS_SQL),
    (acq.bounded_intake, acq.BOUNDED_INTAKE_SQL), (acq.ingest_reconciliation, acq.INGEST_RECONCILIATION_SQL),
    (dj.near_duplicate_removal, ds.NEAR_DUPLICATE_REMOVAL_SQL), (dj.similarity_join, ds.SIMILAR_PAIRS_SQL),
    (dj.pair_edges, ds.PAIR_EDGES_SQL), (dj.edge_vertices, ds.EDGE_VERTICES_SQL),
    (dj.duplicate_graph, ds.DUPLICATE_GRAPH_SQL), (dj.connected_components, ds.CONNECTED_COMPONENTS_SQL),
    (dj.assign_components, ds.ASSIGN_COMPONENTS_SQL), (dj.cluster_urls, ds.CLUSTER_URLS_SQL),
    (dj.earliest_per_cluster, ds.EARLIEST_PER_CLUSTER_SQL),
    (dj.attach_cluster_urls, ds.NEAR_DUPLICATE_REMOVAL_SQL), (dj.cluster_members, ds.CLUSTER_MEMBERS_SQL),
    (dj.duplicate_cluster_report, ds.DUPLICATE_CLUSTER_REPORT_SQL),
    (dj.host_duplicate_share, ds.HOST_DUPLICATE_SHARE_SQL), (dj.survivor_distance, ds.SURVIVOR_DISTANCE_SQL),
    (dj.exact_duplicate_groups, ds.EXACT_DUPLICATE_GROUPS_SQL),
    (dj.revision_distance, ds.REVISION_DISTANCE_SQL),
    (dj.cluster_size_histogram, ds.CLUSTER_SIZE_HISTOGRAM_SQL),
    (dj.dedup_savings_by_batch, ds.DEDUP_SAVINGS_BY_BATCH_SQL), (lj.page_lookup, lj.PAGE_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    compare.assert_same(job(spark, tables), compare.duck(tables), sql, job.__name__)
