-- Each event with the visitors of its state, their features and the label.
SELECT event_seq, email_cliente, (email_cliente IS NOT NULL)::INTEGER AS label,
       (data_evento - last_purchase_date)::INTEGER AS dias_para_evento, if(home_state = estado, 1, 0) AS lives_in_state,
       last_amount, last_tickets, purchases AS compras_historicas, mean_amount AS valor_medio_historico
FROM typed_events LEFT JOIN state_shares USING (estado) LEFT JOIN customer_profiles USING (email_cliente)
