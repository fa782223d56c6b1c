"""Reference SQL (DuckDB dialect) for the retrieval jobs, used by the tests."""

METADATA_FILTER_SQL = r"""
SELECT id FROM vector_chunks
WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT'
  AND json_type(metadata, '$.label') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(metadata, '$.label') AS DOUBLE) = 1
"""

RETRIEVE_TOP_K_SQL = r"""
WITH pairs AS (
  SELECT q.row_id, c.id, c.content,
         list_dot_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[])
           / (sqrt(list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]))
              * sqrt(list_dot_product(c.embedding::DOUBLE[], c.embedding::DOUBLE[]))) AS similarity
  FROM rag_questions q, vector_chunks c
  WHERE q.embedding IS NOT NULL AND c.embedding IS NOT NULL
    AND len(q.embedding) = len(c.embedding)
    AND list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]) > 0
    AND list_dot_product(c.embedding::DOUBLE[], c.embedding::DOUBLE[]) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY similarity DESC, id) AS rank FROM pairs)
SELECT row_id, CAST(rank AS INTEGER) AS rank, id, content, similarity FROM r WHERE rank <= 5
"""


INDEX_FAULTS_SQL = """
WITH f AS (
  SELECT id, CASE
    WHEN id > min(id) OVER (PARTITION BY content, metadata) THEN 'repeated'
    WHEN embedding IS NULL THEN 'no_vector'
    WHEN len(embedding) <> 64 THEN 'wrong_size'
    WHEN len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) > 0 OR len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'no_direction'
  END AS fault FROM vector_chunks)
SELECT id, fault, CASE fault WHEN 'repeated' THEN 'removed' ELSE 'embedded' END AS action FROM f WHERE fault IS NOT NULL
"""
