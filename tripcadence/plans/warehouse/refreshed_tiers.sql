-- Each customer's purchase count, with their tier before and after a refresh.
SELECT c.id_cliente, count(f.id_compra) AS purchases, c.id_categoria AS previous_categoria,
       CASE WHEN purchases > 100 THEN 3 WHEN purchases > 10 THEN 2 WHEN purchases > 0 THEN 1
            ELSE c.id_categoria END AS id_categoria
FROM dim_cliente c LEFT JOIN fato_compra f USING (id_cliente)
GROUP BY c.id_cliente, c.id_categoria
