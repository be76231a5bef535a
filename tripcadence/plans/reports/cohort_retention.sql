-- Active customers per cohort and month.
WITH dated AS (
    SELECT email_cliente, purchase_date,
           date_trunc('month', min(purchase_date) OVER (PARTITION BY email_cliente))::DATE AS cohort_month
    FROM typed_export WHERE email_cliente IS NOT NULL AND purchase_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT email_cliente) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS months_since,
       count(DISTINCT email_cliente) AS active_customers, count(*) AS purchases, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
