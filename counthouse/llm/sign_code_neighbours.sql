-- Every query against every other usable vector.
WITH usable AS (
    SELECT vec_id, array_to_string(list_transform(embedding, lambda x: (x > 0)::INT), '') AS signs
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), compared AS (
    SELECT q.vec_id AS query_id, c.vec_id, hamming(q.signs, c.signs)::INT AS distance
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id AND len(c.signs) = len(q.signs)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank, vec_id, distance
FROM compared
QUALIFY rank <= 20
