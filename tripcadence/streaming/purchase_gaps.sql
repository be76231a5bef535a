-- Each purchase's successor and the days until it.
SELECT row_seq, email_cliente, next_seq, tempo_prox, evento FROM customer_timeline
