-- Key, not-null and status-domain violations of the order tables.
WITH u AS (SELECT user_id AS k, COUNT(*) AS n FROM shop_users GROUP BY user_id),
     o AS (SELECT order_id AS k, COUNT(*) AS n FROM shop_orders GROUP BY order_id),
     l AS (SELECT item_id AS k, COUNT(*) AS n FROM order_lines GROUP BY item_id)
SELECT 'shop_users' AS table_name, 'null_key' AS rule,
       CAST(COALESCE((SELECT SUM(n) FROM u WHERE k IS NULL), 0) AS BIGINT) AS violations
UNION ALL SELECT 'shop_users', 'duplicate_key',
       CAST(COALESCE((SELECT SUM(n) FROM u WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
UNION ALL SELECT 'shop_orders', 'null_key',
       CAST(COALESCE((SELECT SUM(n) FROM o WHERE k IS NULL), 0) AS BIGINT)
UNION ALL SELECT 'shop_orders', 'duplicate_key',
       CAST(COALESCE((SELECT SUM(n) FROM o WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
UNION ALL SELECT 'shop_orders', 'status_domain',
       CAST((SELECT COUNT(*) FROM shop_orders WHERE status IS NOT NULL
             AND status NOT IN ('created', 'shipped', 'delivered', 'cancelled')) AS BIGINT)
UNION ALL SELECT 'order_lines', 'null_key',
       CAST(COALESCE((SELECT SUM(n) FROM l WHERE k IS NULL), 0) AS BIGINT)
UNION ALL SELECT 'order_lines', 'duplicate_key',
       CAST(COALESCE((SELECT SUM(n) FROM l WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
