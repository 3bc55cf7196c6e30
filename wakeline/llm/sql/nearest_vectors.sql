-- Every query is multiplied with every other vector.
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id,
           [floor(256 * CAST(component AS DOUBLE)) FOR component IN embedding] AS vector
    FROM embeddings
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
),
scores AS (
    SELECT query.row_id, query.vec_id AS query_id, other.vec_id,
           CAST(list_inner_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY row_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
