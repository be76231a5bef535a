-- The customers without a complete survival row.
WITH timed AS (
    SELECT email_cliente, count(*) AS n,
           bool_or(amount IS NOT NULL AND tickets IS NOT NULL AND valor_medio_historico IS NOT NULL) AS scored
    FROM customer_timeline GROUP BY email_cliente
)
SELECT email_cliente, count(*) AS purchases, coalesce(n, 0) AS timed_purchases,
       CASE WHEN n IS NULL THEN 'no_valid_time' WHEN n = 1 THEN 'single_purchase' ELSE 'missing_values' END AS reason
FROM travel_export LEFT JOIN timed USING (email_cliente)
WHERE email_cliente IS NOT NULL AND scored IS NOT TRUE
GROUP BY email_cliente, n
