-- Indicator flags for gender, tier and both regions.
WITH rows AS (
    SELECT row_seq, ['genero_' || genero, 'nome_categoria_' || nome_categoria,
                     'regiao_ida_origem_' || regiao_ida_origem, 'regiao_ida_destino_' || regiao_ida_destino] AS own
    FROM travel_export
), indicators AS (
    SELECT * FROM (SELECT DISTINCT unnest([1, 2, 3, 4]) AS place, unnest(own) AS indicator FROM rows)
    QUALIFY indicator > min(indicator) OVER (PARTITION BY place)
), encoded AS (
    SELECT *, (SELECT coalesce(list(indicator ORDER BY place, indicator), []) FROM indicators) AS vocabulary FROM rows
)
SELECT row_seq, [list_contains(own, entry)::INTEGER FOR entry IN vocabulary] AS flags,
       [entry FOR entry IN vocabulary IF list_contains(own, entry)] AS active_names
FROM encoded
