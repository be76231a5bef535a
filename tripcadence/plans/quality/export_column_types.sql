-- Value counts and the inferred type of each export column.
WITH headers AS (
    SELECT file_name, fields, unnest(list_distinct(fields)) AS column_name FROM split_lines WHERE is_header
), found AS (
    SELECT h.file_name, column_name, d.cells[list_position(h.fields, column_name)] AS cell
    FROM headers h LEFT JOIN split_lines d ON d.file_name = h.file_name AND NOT d.is_header
)
SELECT column_name, count(DISTINCT file_name) AS files, count(cell) AS present_values,
       count(*) FILTER (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(TRY_CAST(cell AS DOUBLE))) AS number_values,
       count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) AS integer_values,
       CASE WHEN present_values = 0 THEN 'string' WHEN integer_values = present_values THEN 'bigint'
            WHEN number_values = present_values THEN 'double' ELSE 'string' END AS inferred_type
FROM found
GROUP BY column_name
