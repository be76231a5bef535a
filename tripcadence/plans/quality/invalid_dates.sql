-- The non-null dates of the export and the calendar that don't parse.
SELECT 'travel_export' AS table_name, row_seq, 'data_compra' AS column_name, data_compra AS raw_value
FROM typed_export WHERE data_compra IS NOT NULL AND purchase_date IS NULL
UNION ALL
SELECT 'travel_export', row_seq, 'data_cadastro', data_cadastro
FROM typed_export WHERE data_cadastro IS NOT NULL AND signup_date IS NULL
UNION ALL
SELECT 'event_calendar', event_seq, 'data_evento', date_text
FROM typed_events WHERE date_text IS NOT NULL AND data_evento IS NULL
