-- The customer model's survival rows.
SELECT row_seq, email_cliente, purchase_ts, tempo_prox, evento, dias_desde_ultima, compras_ate_agora,
       valor_medio_historico
FROM customer_timeline
