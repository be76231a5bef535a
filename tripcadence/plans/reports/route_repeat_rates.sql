-- Repeat purchases per route.
SELECT origem, destino, count(*) AS purchases, count(DISTINCT email_cliente) AS customers,
       count(*) FILTER (tempo_prox <= 30) AS repeats_30d, repeats_30d / purchases AS repeat_rate,
       median(tempo_prox::DOUBLE) FILTER (evento = 1) AS median_gap
FROM route_survival_rows
WHERE origem IS NOT NULL AND destino IS NOT NULL
GROUP BY origem, destino
