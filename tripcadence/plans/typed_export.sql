-- The travel export with its numbers, dates and timestamps parsed.
SELECT *,
       CASE WHEN regexp_full_match(valor_total_passagem, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(valor_total_passagem AS DOUBLE))
            THEN TRY_CAST(valor_total_passagem AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(quantidade_passagens, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(quantidade_passagens AS DOUBLE))
            THEN TRY_CAST(quantidade_passagens AS DOUBLE) END AS tickets,
       CASE WHEN regexp_full_match(data_compra, '\d{4}-\d\d-\d\d') AND data_compra >= '0001'
            THEN TRY_CAST(data_compra AS DATE) END AS purchase_date,
       CASE WHEN regexp_full_match(data_cadastro, '\d{4}-\d\d-\d\d') AND data_cadastro >= '0001'
            THEN TRY_CAST(data_cadastro AS DATE) END AS signup_date,
       CASE WHEN regexp_full_match(hora_compra, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN purchase_date + TRY_CAST(hora_compra AS TIME) END AS strict_ts,
       CASE WHEN hora_compra IS NULL THEN purchase_date::TIMESTAMP ELSE strict_ts END AS lenient_ts
FROM travel_export
