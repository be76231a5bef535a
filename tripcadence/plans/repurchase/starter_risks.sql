-- Timed purchases with their relative risk under the starter model; null without a complete row.
SELECT *, exp(-0.0002 * amount - 0.05 * tickets - 0.002 * dias_desde_ultima + 0.00001 * compras_ate_agora
              - 0.1 * weekend + if(nome_categoria = 'VIP', 0.6, 0)) AS risk
FROM customer_timeline
