-- Frequency and mean amount of each purchase's origin and destination.
SELECT row_seq,
       (count(cidade_ida_origem) OVER origin / count(*) OVER ())::FLOAT AS origem_freq,
       (count(cidade_ida_destino) OVER destination / count(*) OVER ())::FLOAT AS destino_freq,
       if(cidade_ida_origem IS NULL, 0, coalesce(avg(amount) OVER origin, 0))::FLOAT AS origem_ticket_mean,
       if(cidade_ida_destino IS NULL, 0, coalesce(avg(amount) OVER destination, 0))::FLOAT AS destino_ticket_mean
FROM typed_export
WHERE email_cliente IS NOT NULL AND lenient_ts IS NOT NULL
WINDOW origin AS (PARTITION BY cidade_ida_origem), destination AS (PARTITION BY cidade_ida_destino)
