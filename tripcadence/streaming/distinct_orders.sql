-- The extract without re-deliveries.
SELECT DISTINCT * EXCLUDE (order_note, received_on) FROM raw_purchases WHERE nk_ota_localizer_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (order_note, received_on) FROM raw_purchases WHERE nk_ota_localizer_id IS NULL
