-- Accounts grouped by the transitive closure of shared addresses.
WITH RECURSIVE holdings AS (
    SELECT id_cliente, email_cliente FROM dim_cliente
    UNION SELECT id_cliente, email_cliente FROM customer_updates WHERE id_cliente IS NOT NULL
), stars AS (
    SELECT id_cliente AS here, min(id_cliente) OVER (PARTITION BY email_cliente) AS there
    FROM holdings WHERE email_cliente IS NOT NULL
), links AS (
    SELECT here, there FROM stars UNION SELECT there, here FROM stars
), reached(origin, id_cliente) AS (
    SELECT id_cliente, id_cliente FROM holdings
    UNION
    SELECT origin, there FROM reached JOIN links ON here = id_cliente WHERE there > origin
), members AS (
    SELECT id_cliente, min(origin) AS group_id FROM reached GROUP BY id_cliente
), sizes AS (
    SELECT group_id, count(DISTINCT id_cliente) AS group_accounts, count(DISTINCT email_cliente) AS group_emails
    FROM members JOIN holdings USING (id_cliente) GROUP BY group_id
)
SELECT id_cliente, group_id, group_accounts, group_emails FROM members JOIN sizes USING (group_id)
