-- Each customer's 30-day score from their latest purchase.
SELECT email_cliente, compras_ate_agora + 1 AS purchases, purchase_ts AS last_ts, 1 - exp(-0.85 * risk) AS prob_30dias
FROM starter_risks
WHERE next_seq IS NULL
