-- The foreign keys that their dimension lacks.
WITH orphans AS (
    SELECT 'fato_compra' AS table_name, column_name, missing_key
    FROM (UNPIVOT fato_compra ON COLUMNS('^id_(cliente|localidade|viacao)') INTO NAME column_name VALUE missing_key)
    WHERE CASE WHEN column_name = 'id_cliente' THEN missing_key NOT IN (SELECT id_cliente FROM dim_cliente)
               WHEN column_name LIKE 'id_viacao%' THEN missing_key NOT IN (SELECT id_viacao FROM dim_viacao)
               ELSE missing_key NOT IN (SELECT id_localidade FROM dim_localidade) END
    UNION ALL
    SELECT 'dim_cliente', 'id_categoria', id_categoria::VARCHAR
    FROM dim_cliente ANTI JOIN dim_categoria_cliente USING (id_categoria)
    WHERE id_categoria IS NOT NULL
)
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL
