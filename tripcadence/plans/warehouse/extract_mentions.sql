-- One row per non-null id in the extract, with its dimension and whether the dimension lacks it.
WITH mentions AS (
    SELECT received_on, too_wide, 'dim_cliente' AS dimension, fk_contact AS dimension_key FROM typed_extract
    UNION ALL
    SELECT received_on, too_wide, 'dim_localidade',
           unnest([place_origin_departure, place_destination_departure, place_origin_return, place_destination_return])
    FROM typed_extract
    UNION ALL
    SELECT received_on, too_wide, 'dim_viacao', unnest([fk_departure_ota_bus_company, fk_return_ota_bus_company])
    FROM typed_extract
), known AS (
    SELECT 'dim_cliente' AS dimension, id_cliente AS dimension_key FROM dim_cliente
    UNION ALL SELECT 'dim_localidade', id_localidade FROM dim_localidade
    UNION ALL SELECT 'dim_viacao', id_viacao FROM dim_viacao
)
SELECT mentions.*, known.dimension IS NULL AS is_new
FROM mentions LEFT JOIN known USING (dimension, dimension_key)
WHERE mentions.dimension_key IS NOT NULL
