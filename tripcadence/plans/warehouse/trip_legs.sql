-- Each fact twice: as its outbound and as its return leg.
SELECT 'ida' AS leg, id_localidade_ida_origem AS id_origem, id_localidade_ida_destino AS id_destino,
       id_viacao_ida AS id_viacao, *
FROM fato_compra
UNION ALL
SELECT 'retorno', id_localidade_retorno_origem, id_localidade_retorno_destino, id_viacao_retorno, * FROM fato_compra
