-- Each municipality with its state and region.
WITH states AS (SELECT cod, sigla FROM estados QUALIFY row_seq = max(row_seq) OVER (PARTITION BY cod))
SELECT row_seq, nome AS cidade, coalesce(sigla, 'Desconhecida') AS estado,
       CASE WHEN sigla IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
            WHEN sigla IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
            WHEN sigla IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
            WHEN sigla IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
            WHEN sigla IN ('PR', 'RS', 'SC') THEN 'Sul'
            ELSE 'Desconhecida' END AS regiao
FROM municipios LEFT JOIN states ON cod = cod_uf
