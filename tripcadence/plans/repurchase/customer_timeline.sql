-- Timed purchases with their neighbours and running history in time order.
SELECT *, strict_ts AS purchase_ts, (isodow(strict_ts) >= 6)::INTEGER AS weekend,
       lead(row_seq) OVER history AS next_seq,
       floor((epoch(lead(strict_ts) OVER history) - epoch(strict_ts)) / 86400)::BIGINT AS days_to_next,
       floor((epoch(max(strict_ts) OVER ()) - epoch(strict_ts)) / 86400)::BIGINT AS days_to_end,
       coalesce(days_to_next, 9999) AS tempo_prox, (days_to_next IS NOT NULL)::INTEGER AS evento,
       floor((epoch(strict_ts) - epoch(lag(strict_ts) OVER history)) / 86400)::BIGINT AS dias_desde_ultima,
       row_number() OVER history - 1 AS compras_ate_agora,
       avg(amount) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valor_medio_historico
FROM typed_export
WHERE email_cliente IS NOT NULL AND strict_ts IS NOT NULL
WINDOW history AS (PARTITION BY email_cliente ORDER BY strict_ts, row_seq)
