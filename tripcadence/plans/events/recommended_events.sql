-- Each customer's three best coming events.
SELECT email_cliente,
       (row_number() OVER (PARTITION BY email_cliente ORDER BY visits DESC, data_evento, event_seq))::INTEGER
           AS event_rank,
       event_seq, evento, (data_evento - last_purchase_date)::INTEGER AS dias_para_evento, visit_share
FROM typed_events JOIN state_shares USING (estado) JOIN customer_profiles USING (email_cliente)
WHERE data_evento > last_purchase_date
QUALIFY event_rank <= 3
