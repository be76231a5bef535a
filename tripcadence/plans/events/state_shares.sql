-- Each customer's share of states and of visits per state.
WITH stops AS (
    SELECT email_cliente,
           unnest([estado_ida_origem, estado_ida_destino, estado_retorno_origem, estado_retorno_destino]) AS estado
    FROM travel_export
)
SELECT email_cliente, estado, count(*) OVER customer AS states, 1 / states AS prob_historica,
       count(*) AS visits, count(*) / sum(count(*)) OVER customer AS visit_share
FROM stops
WHERE email_cliente IS NOT NULL AND estado IS NOT NULL
GROUP BY email_cliente, estado
WINDOW customer AS (PARTITION BY email_cliente)
