-- Row counts of the typed load: rows with a NULL or repeated key, or (orders)
-- a status outside the declared domain, are rejected.
WITH u AS (SELECT user_id AS k, COUNT(*) OVER (PARTITION BY user_id) AS n, FALSE AS bad FROM shop_users),
     o AS (SELECT order_id AS k, COUNT(*) OVER (PARTITION BY order_id) AS n,
                  COALESCE(status IS NOT NULL
                           AND status NOT IN ('created', 'shipped', 'delivered', 'cancelled'), FALSE) AS bad
           FROM shop_orders),
     l AS (SELECT item_id AS k, COUNT(*) OVER (PARTITION BY item_id) AS n, FALSE AS bad FROM order_lines),
     flagged AS (
         SELECT 'shop_users' AS t, (k IS NULL OR n > 1 OR bad) AS rejected FROM u
         UNION ALL SELECT 'shop_orders', (k IS NULL OR n > 1 OR bad) FROM o
         UNION ALL SELECT 'order_lines', (k IS NULL OR n > 1 OR bad) FROM l
     )
SELECT t AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE NOT rejected) AS BIGINT) AS rows_loaded,
       CAST(COUNT(*) FILTER (WHERE rejected) AS BIGINT) AS rows_rejected
FROM flagged GROUP BY t
