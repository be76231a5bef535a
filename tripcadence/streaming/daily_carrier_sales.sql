-- Sales per purchase day and outbound carrier.
SELECT purchase_date AS data_compra, fk_departure_ota_bus_company AS id_viacao, count(*) AS purchases,
       count(*) FILTER (received_on - purchase_date > 1) AS late_purchases,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM typed_extract
WHERE purchase_date IS NOT NULL
GROUP BY ALL
