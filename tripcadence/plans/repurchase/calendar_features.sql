-- Parsed values and calendar features of every export row.
SELECT row_seq, amount, tickets, strict_ts, lenient_ts,
       year(lenient_ts)::INTEGER AS compra_ano, month(lenient_ts)::INTEGER AS compra_mes,
       day(lenient_ts)::INTEGER AS compra_dia, (isodow(lenient_ts) - 1)::INTEGER AS compra_dow,
       (isodow(lenient_ts) >= 6)::INTEGER AS compra_fds, week(lenient_ts)::INTEGER AS compra_semana_ano
FROM typed_export
