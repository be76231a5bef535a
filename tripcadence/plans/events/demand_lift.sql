-- Purchases to each event's city in the 30 days before it, and in the 30 days before those.
SELECT event_seq, data_evento,
       count(*) FILTER (data_evento - purchase_date BETWEEN 1 AND 30) AS purchases_before,
       count(DISTINCT email_cliente) FILTER (data_evento - purchase_date BETWEEN 1 AND 30) AS customers_before,
       count(*) FILTER (data_evento - purchase_date BETWEEN 31 AND 60) AS purchases_baseline,
       purchases_before / nullif(purchases_baseline, 0) AS lift
FROM typed_events LEFT JOIN typed_export ON cidade_ida_destino = cidade AND estado_ida_destino = estado
WHERE data_evento IS NOT NULL
GROUP BY event_seq, data_evento
