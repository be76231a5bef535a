-- The period in which each customer held each tier.
WITH counted AS (
    SELECT id_cliente, data_compra, count(*) OVER (PARTITION BY id_cliente ORDER BY data_compra) AS so_far
    FROM fato_compra
    WHERE id_cliente IS NOT NULL AND data_compra IS NOT NULL
)
SELECT id_cliente, (CASE WHEN so_far <= 10 THEN 1 WHEN so_far <= 100 THEN 2 ELSE 3 END)::BIGINT AS id_categoria,
       min(data_compra) AS valid_from,
       lead(min(data_compra)) OVER (PARTITION BY id_cliente ORDER BY min(data_compra)) AS valid_to,
       min(so_far) AS purchases_at_start
FROM counted
GROUP BY id_cliente, id_categoria
