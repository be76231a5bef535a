-- The extract's fields that don't fit the warehouse.
WITH fields AS (
    UNPIVOT (FROM typed_extract)
    ON fk_contact, place_origin_departure, place_destination_departure, place_origin_return, place_destination_return,
       fk_departure_ota_bus_company, fk_return_ota_bus_company, date_purchase, time_purchase, gmv_success,
       total_tickets_quantity_success
    INTO NAME column_name VALUE raw_value
)
SELECT nk_ota_localizer_id, received_on, column_name,
       CASE column_name
           WHEN 'date_purchase' THEN if(purchase_date IS NULL, 'bad_date', NULL)
           WHEN 'time_purchase' THEN
               CASE WHEN length(raw_value) > 20 THEN 'too_long'
                    WHEN NOT regexp_full_match(raw_value, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'bad_time' END
           WHEN 'gmv_success' THEN
               CASE WHEN NOT amount_is_number THEN 'bad_number' WHEN amount IS NULL THEN 'out_of_range' END
           WHEN 'total_tickets_quantity_success' THEN
               CASE WHEN NOT tickets_is_number THEN 'bad_number' WHEN tickets IS NULL THEN 'out_of_range' END
           ELSE if(length(raw_value) > 64, 'too_long', NULL)
       END AS problem,
       raw_value
FROM fields
WHERE problem IS NOT NULL
