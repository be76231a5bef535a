-- The addresses that several customers hold.
SELECT email_cliente, count(*) AS customers, count(*) FILTER (t.purchases > 0) AS buyers,
       sum(t.purchases)::BIGINT AS purchases, max(t.purchases) AS largest_history, min(id_cliente) AS lowest_id
FROM dim_cliente JOIN refreshed_tiers t USING (id_cliente)
WHERE email_cliente IS NOT NULL
GROUP BY email_cliente
HAVING count(*) > 1
