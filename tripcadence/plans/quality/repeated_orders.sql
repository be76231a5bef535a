-- The order codes that were delivered more than once.
SELECT nk_ota_localizer_id, count(*) AS deliveries,
       count(DISTINCT [fk_contact, date_purchase, time_purchase, place_origin_departure, place_destination_departure,
                       place_origin_return, place_destination_return, fk_departure_ota_bus_company,
                       fk_return_ota_bus_company, gmv_success, total_tickets_quantity_success]) AS versions,
       count(DISTINCT fk_contact) AS customers, min(received_on) AS first_received, max(received_on) AS last_received
FROM raw_purchases
WHERE nk_ota_localizer_id IS NOT NULL
GROUP BY nk_ota_localizer_id
HAVING count(*) > 1
