-- One summary row per customer.
SELECT email_cliente, max(purchase_date) AS last_purchase_date, arg_max(estado_ida_origem, row_seq) AS home_state,
       arg_max(amount, row_seq) AS last_amount, arg_max(tickets, row_seq) AS last_tickets,
       count(*) AS purchases, avg(amount) AS mean_amount
FROM typed_export
WHERE email_cliente IS NOT NULL
GROUP BY email_cliente
