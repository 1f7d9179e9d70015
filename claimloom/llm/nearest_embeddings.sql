WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, v.vec_id, CAST(list_inner_product(q.vector, v.vector) AS BIGINT) AS score
      FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND v.vec_id <> q.vec_id)
QUALIFY rank <= 20
