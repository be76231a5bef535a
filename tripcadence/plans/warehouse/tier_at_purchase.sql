-- The purchases of earlier days, and the tier that they had earned, at each purchase.
SELECT id_compra, id_cliente, data_compra,
       CASE WHEN id_cliente IS NOT NULL AND data_compra IS NOT NULL
            THEN rank() OVER (PARTITION BY id_cliente ORDER BY data_compra NULLS LAST) - 1 END AS earlier_purchases,
       (CASE WHEN earlier_purchases > 100 THEN 3 WHEN earlier_purchases > 10 THEN 2
             WHEN earlier_purchases > 0 THEN 1 END)::BIGINT AS id_categoria
FROM fato_compra
