-- The customer dimension after the update batch.
SELECT *, false AS updated FROM dim_cliente ANTI JOIN customer_updates USING (id_cliente)
UNION ALL
SELECT * EXCLUDE (row_seq), true FROM customer_updates SEMI JOIN dim_cliente USING (id_cliente)
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY id_cliente)
