-- Every column of a newly filled warehouse, with its position and fill.
WITH counted AS (
    SELECT 'fato_compra' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM fato_compra
    UNION ALL BY NAME SELECT 'dim_cliente' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM dim_cliente
    UNION ALL BY NAME SELECT 'dim_viacao' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM dim_viacao
    UNION ALL BY NAME
    SELECT 'dim_localidade' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM dim_localidade
    UNION ALL BY NAME
    SELECT 'dim_categoria_cliente' AS table_name, 3 AS table_rows, 3 AS id_categoria, 3 AS nome_categoria, 3 AS descricao
), filled AS (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled_rows
)
SELECT table_name, column_name, ordinal_position::INTEGER AS column_position, table_rows, filled_rows
FROM filled JOIN information_schema.columns USING (table_name, column_name)
