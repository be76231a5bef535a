-- Customers, purchases and revenue per move between tiers.
SELECT previous_categoria AS from_categoria, id_categoria AS to_categoria,
       count(DISTINCT id_cliente) AS customers, count(id_compra) AS purchases,
       coalesce(sum(valor_total_passagem), 0)::DECIMAL(20, 2) AS amount
FROM refreshed_tiers LEFT JOIN fato_compra USING (id_cliente)
GROUP BY ALL
