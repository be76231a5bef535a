-- The customer dimension after all accepted updates.
WITH versions AS (
    SELECT *, NULL::BIGINT AS last_seq FROM dim_cliente
    UNION ALL
    SELECT * EXCLUDE (row_seq), row_seq FROM customer_updates
    WHERE id_cliente IS NOT NULL
      AND (id_categoria IS NULL OR id_categoria IN (SELECT id_categoria FROM dim_categoria_cliente))
)
SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY last_seq DESC NULLS LAST) = 1
