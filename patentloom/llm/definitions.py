"""Brute-force DuckDB SQL reference implementations of some corpus queries, used by the tests to validate the jobs."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle FROM placed WHERE next_word NOT NULL OR n = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""

UNIGRAM_SCORES_SQL = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM words JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT coalesce(sum(uses), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1) / (SELECT coalesce(sum(uses), 0) + 0.1 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
"""Computes all ``language_model_scores`` columns except ``score``. Also reads a ``folds(doc_id, held_out)`` table."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

SHARED_PREFIXES_SQL = """
WITH filled AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
whole AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST, role, text) AS turns
    FROM filled WHERE conv_id NOT NULL GROUP BY conv_id
),
nodes AS MATERIALIZED (
    SELECT turns[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        count(*) FILTER (depth = len(turns)) AS n_ends,
        coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)), '') AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM whole) GROUP BY prefix, depth
),
children AS (SELECT prefix[:depth - 1] AS prefix, count(*) AS n FROM nodes WHERE depth > 0 GROUP BY 1),
subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) AS n_nodes, count(*) FILTER (n IS NULL) AS n_leaves,
        sum((n_convs - 1) * coalesce(strlen(prefix[-1][2]), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN children USING (prefix)) GROUP BY 1
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, coalesce(n, 0) AS n_children, n_leaves,
    saved_tokens, sha256(own.ends) AS ends_sha256, own.n_ends, n_nodes
FROM nodes own JOIN subtrees USING (prefix) LEFT JOIN children USING (prefix)
LEFT JOIN nodes parent ON parent.depth = own.depth - 1 AND parent.prefix = own.prefix[:own.depth - 1]
"""

_K_MEANS_ITERATION_SQL = """
assigned_{now} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids_{now} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
centroids_{next} AS MATERIALIZED (
    SELECT cluster, place, coalesce((sum(x) - (sum(x) % count(x) + count(x)) % count(x)) // count(x), c)::BIGINT AS c
    FROM centroids_{now} LEFT JOIN (FROM assigned_{now} JOIN components USING (vec_id)) USING (cluster, place)
    GROUP BY cluster, place, c
),"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH kept AS (
    FROM embeddings WHERE len(embedding) = 64 AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept
),
drawn AS (SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster FROM kept),
centroids_0 AS (SELECT cluster, place, x AS c FROM drawn JOIN components USING (vec_id) WHERE cluster < 40),
{"".join(_K_MEANS_ITERATION_SQL.format(now=iteration, next=iteration + 1) for iteration in range(6))}
checksums AS (SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_5 GROUP BY 1)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_5 JOIN checksums USING (cluster)
"""
