-- One row per fact with the attributes of its customer and locations.
SELECT id_compra, email_cliente, data_compra, hora_compra, valor_total_passagem, quantidade_passagens,
       genero, nome_categoria,
       out_from.regiao AS regiao_ida_origem, out_to.regiao AS regiao_ida_destino,
       out_from.cidade AS cidade_ida_origem, out_to.cidade AS cidade_ida_destino,
       out_from.estado AS estado_ida_origem, out_to.estado AS estado_ida_destino,
       back_from.estado AS estado_retorno_origem, back_to.estado AS estado_retorno_destino,
       data_cadastro
FROM fato_compra
LEFT JOIN dim_cliente USING (id_cliente)
LEFT JOIN dim_categoria_cliente USING (id_categoria)
LEFT JOIN dim_localidade out_from ON out_from.id_localidade = id_localidade_ida_origem
LEFT JOIN dim_localidade out_to ON out_to.id_localidade = id_localidade_ida_destino
LEFT JOIN dim_localidade back_from ON back_from.id_localidade = id_localidade_retorno_origem
LEFT JOIN dim_localidade back_to ON back_to.id_localidade = id_localidade_retorno_destino
