-- Monthly sales by city, state and region.
SELECT date_trunc('month', data_compra)::DATE AS month_start,
       CASE grouping(regiao, estado, cidade) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region'
            ELSE 'total' END AS grain,
       regiao, estado, cidade, count(*) AS purchases, count(DISTINCT id_cliente) AS customers,
       coalesce(sum(quantidade_passagens), 0)::BIGINT AS tickets,
       coalesce(sum(valor_total_passagem), 0)::DECIMAL(20, 2) AS amount
FROM fato_compra LEFT JOIN dim_localidade ON id_localidade = id_localidade_ida_destino
GROUP BY month_start, ROLLUP (regiao, estado, cidade)
