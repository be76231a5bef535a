-- The route model's survival rows.
WITH kept AS (
    SELECT row_seq, email_cliente, cidade_ida_origem AS origem, cidade_ida_destino AS destino, amount,
           epoch(lenient_ts) AS moment
    FROM typed_export WHERE email_cliente IS NOT NULL AND lenient_ts IS NOT NULL
), gaps AS (
    SELECT *, if(origem IS NULL OR destino IS NULL, NULL, floor((lead(moment) OVER route - moment) / 86400)) AS gap
    FROM kept WINDOW route AS (PARTITION BY email_cliente, origem, destino ORDER BY moment, row_seq)
)
SELECT row_seq, email_cliente, origem, destino, coalesce(gap, 9999)::BIGINT AS tempo_prox,
       (gap IS NOT NULL)::INTEGER AS evento,
       floor((moment - lag(moment) OVER history) / 86400)::BIGINT AS dias_desde_ultima,
       row_number() OVER history - 1 AS compras_ate_agora,
       (CASE WHEN lag(amount) OVER history IS NOT NULL
             THEN sum(amount) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) / compras_ate_agora
        END)::FLOAT AS valor_medio_historico
FROM gaps
WINDOW history AS (PARTITION BY email_cliente ORDER BY origem NULLS LAST, destino NULLS LAST, moment, row_seq)
