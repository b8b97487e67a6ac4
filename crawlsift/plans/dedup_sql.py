"""Reference SQL (DuckDB dialect) for the near-duplicate jobs, used as test oracles.

The SQL states the result by brute force: an exact token self-join for Jaccard
distances and a recursive transitive closure for components. It is correct and
simple, not fast; the Spark jobs in ``dedup_jobs`` compute the same results at scale.
Tables are referenced by name (``crawl_docs``).
"""

# Shared chain: token sets, linked vertex pairs, components and labelled rows.
DEDUP_BASE = r"""
docs AS (
  SELECT url, raw_text, file_path, processed_at, language, coalesce('=' || language, '') AS g
  FROM crawl_docs
),
low AS (
  -- lower case as Java does it: a capital sigma ending a word becomes the final sigma
  SELECT *, lower(regexp_replace(raw_text, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS lowered FROM docs
),
tok AS (
  SELECT *,
    CASE WHEN raw_text IS NULL THEN []::VARCHAR[]
         WHEN regexp_replace(lowered, '[ \t\n\x0B\f\r]+$', '') = '' AND raw_text <> '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(lowered, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
    END AS toks
  FROM low
),
rowsets AS (
  SELECT *, list_sort(list_distinct(toks)) AS elems, len(list_filter(toks, lambda x: x <> '')) > 0 AS linkable
  FROM tok
),
vsets AS (
  SELECT g, url, elems, row_number() OVER (ORDER BY g, url, elems) AS sid
  FROM (SELECT DISTINCT g, url, elems FROM rowsets WHERE linkable)
),
vtok AS (SELECT sid, g, url, len(elems) AS n, unnest(elems) AS t FROM vsets),
overlap AS (
  SELECT a.g, a.url AS ua, b.url AS ub, a.n AS na, b.n AS nb, count(*) AS k
  FROM vtok a JOIN vtok b ON a.g = b.g AND a.t = b.t AND a.sid < b.sid AND a.url <> b.url
  GROUP BY a.sid, b.sid, a.g, a.url, b.url, a.n, b.n
),
pairs AS (
  SELECT g, least(ua, ub) AS url_a, greatest(ua, ub) AS url_b, min(1 - k::DOUBLE / (na + nb - k)) AS distance
  FROM overlap
  WHERE 1 - k::DOUBLE / (na + nb - k) < {threshold}
  GROUP BY 1, 2, 3
),
vertices AS (SELECT DISTINCT g, url FROM docs),
dir_edges AS (SELECT g, url_a AS a, url_b AS b FROM pairs UNION SELECT g, url_b, url_a FROM pairs),
reach(g, v, r) AS (
  SELECT g, url, url FROM vertices
  UNION
  SELECT e.g, reach.v, e.b FROM reach JOIN dir_edges e ON reach.g = e.g AND reach.r = e.a
),
labels AS (SELECT g, v AS url, min(r) AS component_id FROM reach GROUP BY g, v),
clustered AS (
  SELECT d.*, l.component_id,
    row_number() OVER (PARTITION BY d.g, l.component_id
                       ORDER BY processed_at, d.url, file_path, raw_text NULLS FIRST) AS pos
  FROM rowsets d JOIN labels l ON d.g = l.g AND d.url = l.url
),
kept AS (SELECT * FROM clustered WHERE pos = 1),
url_lists AS (
  SELECT g, component_id, list_sort(list(url)) AS all_urls, count(*) AS n_rows, count(DISTINCT url) AS n_urls
  FROM clustered GROUP BY g, component_id
)
"""


def _with(final: str, threshold: float = 0.1) -> str:
    return "WITH RECURSIVE " + DEDUP_BASE.replace("{threshold}", repr(float(threshold))) + final


NEAR_DUPLICATE_REMOVAL_SQL = _with("""
SELECT k.component_id, k.url, k.raw_text, k.file_path, k.processed_at, k.language, u.all_urls
FROM kept k JOIN url_lists u ON k.g = u.g AND k.component_id = u.component_id
""")

SIMILAR_PAIRS_SQL = _with("""
SELECT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language, url_a, url_b, distance FROM pairs
""")

PAIR_EDGES_SQL = _with("""
SELECT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language, url_a, url_b FROM pairs
""")

EDGE_VERTICES_SQL = _with("""
SELECT DISTINCT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language, url
FROM (SELECT g, url_a AS url FROM pairs UNION ALL SELECT g, url_b FROM pairs)
""")

DUPLICATE_GRAPH_SQL = _with("""
SELECT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language, url,
       count(*) AS degree, min(distance) AS min_distance
FROM (SELECT g, url_a AS url, distance FROM pairs UNION ALL SELECT g, url_b, distance FROM pairs)
GROUP BY g, url
""")

CONNECTED_COMPONENTS_SQL = _with("""
SELECT CASE WHEN l.g = '' THEN NULL ELSE substr(l.g, 2) END AS language, l.url, l.component_id,
       count(*) OVER (PARTITION BY l.g, l.component_id) AS component_size
FROM labels l
""")

ASSIGN_COMPONENTS_SQL = _with("""
SELECT url, raw_text, file_path, processed_at, language, component_id FROM clustered
""")

CLUSTER_URLS_SQL = _with("""
SELECT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language, component_id, all_urls, n_rows, n_urls
FROM url_lists
""")

EARLIEST_PER_CLUSTER_SQL = _with("""
SELECT url, raw_text, file_path, processed_at, language, component_id FROM kept
""")

CLUSTER_MEMBERS_SQL = _with("""
SELECT language, component_id, url, processed_at, file_path, pos = 1 AS is_kept FROM clustered
""")

DUPLICATE_CLUSTER_REPORT_SQL = _with("""
, csize AS (
  SELECT c.g, c.component_id, count(*) AS n_rows, count(DISTINCT c.url) AS n_vertices
  FROM clustered c GROUP BY 1, 2
)
SELECT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language,
       sum(n_rows)::BIGINT AS n_rows, count(*) AS n_clusters, (sum(n_rows) - count(*))::BIGINT AS n_removed,
       count(*) FILTER (WHERE n_rows >= 2) AS n_multi,
       coalesce(sum(n_rows) FILTER (WHERE n_vertices >= 2), 0)::BIGINT AS n_linked_rows,
       max(n_rows) AS largest_cluster
FROM csize GROUP BY g
""")

HOST_DUPLICATE_SHARE_SQL = _with("""
SELECT host, count(*) AS n_rows, count(*) FILTER (WHERE pos = 1) AS n_kept,
       count(*) - count(*) FILTER (WHERE pos = 1) AS n_removed,
       (count(*) - count(*) FILTER (WHERE pos = 1))::DOUBLE / count(*) AS removed_share
FROM (SELECT CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host, pos
      FROM clustered)
GROUP BY host
""")

SURVIVOR_DISTANCE_SQL = _with("""
SELECT c.language, c.component_id, c.url, c.processed_at,
       CASE WHEN c.linkable AND k.linkable THEN
         1 - len(list_intersect(c.elems, k.elems))::DOUBLE
             / (len(c.elems) + len(k.elems) - len(list_intersect(c.elems, k.elems))) END AS distance
FROM clustered c JOIN kept k ON c.g = k.g AND c.component_id = k.component_id
""")

EXACT_DUPLICATE_GROUPS_SQL = _with("""
SELECT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language, min(url) AS first_url,
       count(DISTINCT url) AS n_urls, count(*) AS n_rows
FROM rowsets WHERE linkable GROUP BY g, elems HAVING count(DISTINCT url) >= 2
""")

REVISION_DISTANCE_SQL = _with("""
, ordered AS (
  SELECT url, processed_at, elems, linkable,
         lag(processed_at) OVER w AS prev_processed_at, lag(elems) OVER w AS prev_elems,
         lag(linkable) OVER w AS prev_linkable, row_number() OVER w AS pos
  FROM rowsets
  WINDOW w AS (PARTITION BY url ORDER BY processed_at, raw_text NULLS FIRST, file_path)
)
SELECT url, processed_at, prev_processed_at,
       CASE WHEN linkable AND prev_linkable THEN
         1 - len(list_intersect(elems, prev_elems))::DOUBLE
             / (len(elems) + len(prev_elems) - len(list_intersect(elems, prev_elems))) END AS distance
FROM ordered WHERE pos > 1
""")

CLUSTER_SIZE_HISTOGRAM_SQL = _with("""
SELECT CASE WHEN g = '' THEN NULL ELSE substr(g, 2) END AS language, n_rows AS cluster_rows, count(*) AS n_clusters
FROM url_lists GROUP BY g, n_rows
""")

DEDUP_SAVINGS_BY_BATCH_SQL = _with("""
SELECT processed_at AS batch_at, count(*) AS n_rows, count(*) FILTER (WHERE pos = 1) AS n_kept,
       count(*) - count(*) FILTER (WHERE pos = 1) AS n_removed
FROM clustered GROUP BY processed_at
""")
