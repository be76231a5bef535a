-- Quantiles of the days between purchases, per tier and origin region.
WITH sorted AS (
    SELECT nome_categoria, regiao_ida_origem, count(*) AS gaps, list(days_to_next ORDER BY days_to_next) AS ascending
    FROM customer_timeline WHERE evento = 1 GROUP BY ALL
)
SELECT nome_categoria, regiao_ida_origem, gaps,
       ascending[(25 * gaps + 99) // 100] AS p25, ascending[(50 * gaps + 99) // 100] AS p50,
       ascending[(75 * gaps + 99) // 100] AS p75, ascending[(90 * gaps + 99) // 100] AS p90,
       ascending[(99 * gaps + 99) // 100] AS p99
FROM sorted
