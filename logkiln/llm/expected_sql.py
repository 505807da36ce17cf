"""DuckDB reference SQL for the expected results of two corpus queries."""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
    doc_id = max(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW equals AS (PARTITION BY content)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, coalesce(list_sum(list_transform(
        list_zip(asked.vector, other.vector), lambda two: two[1] * two[2])), 0)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""
