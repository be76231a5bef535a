-- Purchase counts and tiers once all facts have arrived.
SELECT id_cliente, purchases, id_categoria FROM refreshed_tiers
