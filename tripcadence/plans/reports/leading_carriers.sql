-- The three carriers with most legs on each route.
SELECT id_origem, id_destino,
       (row_number() OVER (PARTITION BY id_origem, id_destino ORDER BY count(*) DESC, id_viacao))::INTEGER
           AS carrier_rank,
       id_viacao, nome_viacao, count(*) AS legs,
       count(*) / sum(count(*)) OVER (PARTITION BY id_origem, id_destino) AS leg_share
FROM trip_legs LEFT JOIN dim_viacao USING (id_viacao)
WHERE id_origem IS NOT NULL AND id_destino IS NOT NULL AND id_viacao IS NOT NULL
GROUP BY id_origem, id_destino, id_viacao, nome_viacao
QUALIFY carrier_rank <= 3
