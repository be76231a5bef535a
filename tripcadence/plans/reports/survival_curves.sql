-- Kaplan-Meier curves of the time to repurchase, per tier.
WITH days AS (
    SELECT nome_categoria, coalesce(days_to_next, days_to_end) AS elapsed_days, sum(evento)::BIGINT AS repurchases,
           (sum(count(*)) OVER (PARTITION BY nome_categoria ORDER BY elapsed_days DESC))::BIGINT AS at_risk
    FROM customer_timeline
    GROUP BY nome_categoria, elapsed_days
)
SELECT *, product(1 - repurchases / at_risk) OVER (PARTITION BY nome_categoria ORDER BY elapsed_days) AS survival
FROM days
WHERE repurchases > 0
