-- What each arrival day adds to the warehouse.
WITH days AS (
    SELECT received_on, count(*) FILTER (NOT too_wide) AS facts, count(*) FILTER (too_wide) AS quarantined,
           count(*) FILTER (NOT too_wide AND purchase_date IS NULL) AS undated_facts
    FROM typed_extract GROUP BY received_on
), new_keys AS (
    SELECT dimension, min(received_on) AS received_on
    FROM extract_mentions WHERE is_new AND NOT too_wide GROUP BY dimension, dimension_key
)
SELECT received_on, facts, quarantined, undated_facts,
       count(*) FILTER (dimension = 'dim_cliente') AS new_customers,
       count(*) FILTER (dimension = 'dim_localidade') AS new_locations,
       count(*) FILTER (dimension = 'dim_viacao') AS new_carriers
FROM days LEFT JOIN new_keys USING (received_on)
GROUP BY ALL
