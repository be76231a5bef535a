-- Nulls, distinct values, width and commonest value of each purchase field.
WITH fields AS (
    SELECT column_name FROM information_schema.columns
    WHERE table_name = 'raw_purchases' AND column_name NOT IN ('order_note', 'received_on')
), counts AS (
    SELECT column_name, text, count(*) AS n
    FROM (UNPIVOT raw_purchases ON COLUMNS(* EXCLUDE (order_note, received_on)) INTO NAME column_name VALUE text)
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM raw_purchases) AS total_rows,
       ((SELECT count(*) FROM raw_purchases) - coalesce(sum(n), 0))::BIGINT AS null_rows,
       count(text) AS distinct_values, max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) AS top_value, coalesce(max(n), 0) AS top_rows
FROM fields LEFT JOIN counts USING (column_name)
GROUP BY column_name
