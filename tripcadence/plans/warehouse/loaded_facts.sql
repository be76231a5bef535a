-- The facts that an extract yields, without their generated ids.
SELECT fk_contact AS id_cliente,
       place_origin_departure AS id_localidade_ida_origem,
       place_destination_departure AS id_localidade_ida_destino,
       fk_departure_ota_bus_company AS id_viacao_ida,
       place_origin_return AS id_localidade_retorno_origem,
       place_destination_return AS id_localidade_retorno_destino,
       fk_return_ota_bus_company AS id_viacao_retorno,
       purchase_date AS data_compra,
       time_purchase AS hora_compra,
       amount AS valor_total_passagem,
       tickets AS quantidade_passagens
FROM typed_extract
WHERE NOT too_wide
