-- The calendar with its day-first dates parsed.
SELECT row_seq AS event_seq, evento, cidade, estado, c.data_evento AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') AND date_text NOT LIKE '%/0000'
            THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS data_evento
FROM event_calendar c
