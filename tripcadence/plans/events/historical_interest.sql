-- Each event with the visitors of its state and their historical share.
SELECT event_seq, email_cliente, coalesce(prob_historica, 0) AS probabilidade_evento, evento, data_evento, cidade
FROM typed_events LEFT JOIN state_shares USING (estado)
