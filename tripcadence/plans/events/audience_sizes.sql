-- Visitors, residents and total interest per event.
SELECT event_seq, evento, estado, count(email_cliente) AS audience, count(*) FILTER (home_state = estado) AS residents,
       coalesce(sum(prob_historica), 0) AS total_interest
FROM typed_events LEFT JOIN state_shares USING (estado) LEFT JOIN customer_profiles USING (email_cliente)
GROUP BY event_seq, evento, estado
