SELECT 'ida' AS leg, * FROM fato_compra WHERE EXISTS (
    SELECT 1 FROM newest_delivery
    WHERE place_origin_departure = id_localidade_ida_origem
      AND place_destination_departure = id_localidade_ida_destino
      AND (fk_departure_ota_bus_company IS NULL OR fk_departure_ota_bus_company = id_viacao_ida)
)
UNION ALL
SELECT 'retorno' AS leg, * FROM fato_compra WHERE EXISTS (
    SELECT 1 FROM newest_delivery
    WHERE place_origin_departure = id_localidade_retorno_origem
      AND place_destination_departure = id_localidade_retorno_destino
      AND (fk_departure_ota_bus_company IS NULL OR fk_departure_ota_bus_company = id_viacao_retorno)
)
