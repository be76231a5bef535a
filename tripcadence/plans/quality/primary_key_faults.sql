-- Null and repeated keys per table.
WITH audited AS (
    SELECT 'fato_compra' AS table_name, 'id_compra' AS key_column, list(id_compra) AS ids FROM fato_compra
    UNION ALL SELECT 'dim_cliente', 'id_cliente', list(id_cliente) FROM dim_cliente
    UNION ALL SELECT 'dim_localidade', 'id_localidade', list(id_localidade) FROM dim_localidade
    UNION ALL SELECT 'dim_viacao', 'id_viacao', list(id_viacao) FROM dim_viacao
    UNION ALL SELECT 'dim_categoria_cliente', 'id_categoria', list(id_categoria::VARCHAR) FROM dim_categoria_cliente
    UNION ALL SELECT 'raw_purchases', 'nk_ota_localizer_id', list(nk_ota_localizer_id) FROM raw_purchases
    UNION ALL SELECT 'customer_updates', 'id_cliente', list(id_cliente) FROM customer_updates
    UNION ALL SELECT 'estados', 'cod', list(cod::VARCHAR) FROM estados
), counts AS (
    SELECT table_name, id, count(*) AS n FROM (SELECT table_name, unnest(ids) AS id FROM audited) GROUP BY ALL
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys, count(id) FILTER (n > 1) AS repeated_keys,
       total_rows - null_keys - count(id) AS surplus_rows
FROM audited LEFT JOIN counts USING (table_name)
GROUP BY table_name, key_column
