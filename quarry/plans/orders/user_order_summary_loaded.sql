-- The whole recent-user report over rows that pass the load rules (unique non-NULL keys,
-- order status NULL or in the declared domain).
WITH u AS (
    SELECT * FROM shop_users
    WHERE user_id IN (SELECT user_id FROM shop_users GROUP BY user_id HAVING COUNT(*) = 1)
),
o AS (
    SELECT * FROM shop_orders
    WHERE order_id IN (SELECT order_id FROM shop_orders GROUP BY order_id HAVING COUNT(*) = 1)
      AND (status IS NULL OR status IN ('created', 'shipped', 'delivered', 'cancelled'))
),
l AS (
    SELECT * FROM order_lines
    WHERE item_id IN (SELECT item_id FROM order_lines GROUP BY item_id HAVING COUNT(*) = 1)
),
recent AS (
    SELECT user_id, username, email FROM u WHERE registration_date > DATE '2024-01-01'
),
counted AS (
    SELECT o.user_id, o.order_date, o.status, l.quantity, l.price_per_item
    FROM o JOIN l ON l.order_id = o.order_id
    WHERE o.user_id IN (SELECT user_id FROM recent)
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS FIRST) AS rk
    FROM counted
),
agg AS (
    SELECT user_id,
           SUM(CASE WHEN status = 'delivered' THEN quantity * price_per_item END) AS total_delivered,
           SUM(CASE WHEN status = 'cancelled' THEN quantity * price_per_item END) AS total_cancelled,
           SUM(CASE WHEN rk = 1 THEN quantity END) AS items_in_first_order
    FROM ranked GROUP BY user_id
)
SELECT r.user_id, r.username, r.email,
       CAST(a.total_delivered AS DECIMAL(31,2)) AS total_delivered,
       CAST(a.total_cancelled AS DECIMAL(31,2)) AS total_cancelled,
       CAST(a.items_in_first_order AS BIGINT) AS items_in_first_order
FROM recent r LEFT JOIN agg a ON a.user_id = r.user_id
