-- The raw extract with its fields parsed, and whether the row is too wide for the warehouse.
SELECT *,
       CASE WHEN regexp_full_match(date_purchase, '\d{4}-\d\d-\d\d') AND date_purchase >= '0001'
            THEN TRY_CAST(date_purchase AS DATE) END AS purchase_date,
       regexp_full_match(gmv_success, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND coalesce(isfinite(TRY_CAST(gmv_success AS DOUBLE)), false) AS amount_is_number,
       regexp_full_match(total_tickets_quantity_success, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND coalesce(isfinite(TRY_CAST(total_tickets_quantity_success AS DOUBLE)), false) AS tickets_is_number,
       CASE WHEN amount_is_number
            THEN TRY_CAST(round(TRY_CAST(gmv_success AS DECIMAL(38, 27)), 2) AS DECIMAL(10, 2)) END AS amount,
       CASE WHEN tickets_is_number AND TRY_CAST(total_tickets_quantity_success AS DECIMAL(38, 27)) % 1 = 0
            THEN TRY_CAST(TRY_CAST(total_tickets_quantity_success AS DOUBLE) AS INTEGER) END AS tickets,
       coalesce(length(time_purchase) > 20
                OR greatest(length(fk_contact), length(place_origin_departure), length(place_destination_departure),
                            length(place_origin_return), length(place_destination_return),
                            length(fk_departure_ota_bus_company), length(fk_return_ota_bus_company)) > 64,
                false) AS too_wide
FROM raw_purchases
