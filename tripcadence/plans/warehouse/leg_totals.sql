-- Totals per leg, route and carrier.
SELECT leg, id_origem, id_destino, id_viacao, count(*) AS purchases, count(DISTINCT id_cliente) AS customers,
       sum(quantidade_passagens)::BIGINT AS tickets, max(data_compra) AS last_date
FROM trip_legs
WHERE coalesce(id_origem, id_destino, id_viacao) IS NOT NULL
GROUP BY ALL
