WITH cells AS (
    SELECT 'fato_compra' AS table_name, column_name, value
    FROM (SELECT * EXCLUDE (data_compra, valor_total_passagem, quantidade_passagens) FROM fato_compra
          RIGHT JOIN (SELECT 1 AS one) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE one)))
    UNION ALL
    SELECT 'dim_cliente' AS table_name, column_name, value
    FROM (SELECT * EXCLUDE (data_cadastro, data_nascimento, id_categoria) FROM dim_cliente
          RIGHT JOIN (SELECT 1 AS one) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE one)))
    UNION ALL
    SELECT 'dim_localidade' AS table_name, column_name, value
    FROM (SELECT * FROM dim_localidade
          RIGHT JOIN (SELECT 1 AS one) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE one)))
    UNION ALL
    SELECT 'dim_viacao' AS table_name, column_name, value
    FROM (SELECT * FROM dim_viacao
          RIGHT JOIN (SELECT 1 AS one) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE one)))
    UNION ALL
    SELECT 'dim_categoria_cliente' AS table_name, column_name, value
    FROM (SELECT * EXCLUDE (id_categoria) FROM dim_categoria_cliente
          RIGHT JOIN (SELECT 1 AS one) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE one)))
    UNION ALL
    SELECT 'customer_updates' AS table_name, column_name, value
    FROM (SELECT * EXCLUDE (row_seq, data_cadastro, data_nascimento, id_categoria) FROM customer_updates
          RIGHT JOIN (SELECT 1 AS one) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE one)))
), limits AS (
    SELECT *, CASE WHEN starts_with(column_name, 'id_') THEN 64
                   WHEN column_name IN ('nome_cliente', 'email_cliente', 'cidade') THEN 150
                   WHEN column_name IN ('nome_localidade', 'nome_viacao', 'descricao') THEN 200
                   WHEN column_name = 'nome_categoria' THEN 50
                   WHEN column_name = 'estado' THEN 2
                   ELSE 20 END AS allowed_length
    FROM cells
)
SELECT table_name, column_name, allowed_length, max(length(value))::INT AS max_length,
       count(*) FILTER (length(value) > allowed_length) AS overlong_rows
FROM limits
GROUP BY ALL
