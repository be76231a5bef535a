-- Breslow's baseline hazard for the timing model.
WITH days AS (
    SELECT tempo_prox, sum(evento)::BIGINT AS repurchases, (sum(count(*)) OVER longer)::BIGINT AS at_risk,
           sum(sum(exp(-0.004 * dias_desde_ultima - 0.05 * weekend - 0.01 * month(purchase_ts)))) OVER longer
               AS risk_weight
    FROM customer_timeline
    WHERE compras_ate_agora > 0
    GROUP BY tempo_prox
    WINDOW longer AS (ORDER BY tempo_prox DESC)
)
SELECT *, sum(if(repurchases = 0, 0, repurchases / risk_weight)) OVER (ORDER BY tempo_prox) AS cumulative_hazard
FROM days
