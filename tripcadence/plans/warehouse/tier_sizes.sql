-- Customers, e-mails and sign-up dates per stored tier.
SELECT id_categoria, nome_categoria, count(*) AS customers, count(DISTINCT email_cliente) AS emails,
       min(data_cadastro) AS first_signup, max(data_cadastro) AS last_signup
FROM dim_cliente LEFT JOIN dim_categoria_cliente USING (id_categoria)
GROUP BY ALL
