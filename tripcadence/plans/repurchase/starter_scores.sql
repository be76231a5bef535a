-- The starter model's probabilities at 7, 30 and 90 days.
SELECT row_seq, email_cliente,
       1 - exp(-0.5 * risk) AS prob_7dias,
       1 - exp(-(0.5 + (1.1 - 0.5) * (30 - 7) / (45 - 7)) * risk) AS prob_30dias,
       1 - exp(-(1.1 + (2.0 - 1.1) * (90 - 45) / (365 - 45)) * risk) AS prob_90dias
FROM starter_risks
WHERE risk IS NOT NULL
