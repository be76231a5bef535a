-- Totals per customer id in the fact table.
SELECT id_cliente, count(*) AS purchases, sum(quantidade_passagens)::BIGINT AS tickets,
       sum(valor_total_passagem)::DECIMAL(20, 2) AS amount, min(data_compra) AS first_date, max(data_compra) AS last_date
FROM fato_compra
GROUP BY id_cliente
