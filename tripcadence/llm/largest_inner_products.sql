-- For each embedding whose id is divisible by 20, exactly the 20 largest inner products among all others.
WITH
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part <> 0 FOR part IN embedding])
),
products AS (
    SELECT asked.vec_id AS query_id, other.vec_id, max(list_dot_product(asked.vector, other.vector)) AS score
    FROM usable asked JOIN usable other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
