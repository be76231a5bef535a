-- How each warehouse table grows when the extract is appended.
WITH sizes AS (
    SELECT 'fato_compra' AS table_name, count(*) AS rows_before FROM fato_compra
    UNION ALL SELECT 'dim_cliente', count(*) FROM dim_cliente
    UNION ALL SELECT 'dim_localidade', count(*) FROM dim_localidade
    UNION ALL SELECT 'dim_viacao', count(*) FROM dim_viacao
), additions AS (
    SELECT dimension AS table_name, count(DISTINCT dimension_key) AS added
    FROM extract_mentions WHERE is_new AND NOT too_wide GROUP BY dimension
    UNION ALL SELECT 'fato_compra', count(*) FROM typed_extract WHERE NOT too_wide
)
SELECT table_name, rows_before, coalesce(added, 0) AS rows_added,
       if(table_name = 'fato_compra', 0, rows_added) AS rows_enriched, rows_before + rows_added AS rows_after
FROM sizes LEFT JOIN additions USING (table_name)
