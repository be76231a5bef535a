-- The event-interest scores once all purchases have arrived.
SELECT event_seq, email_cliente, probabilidade_evento FROM historical_interest
