-- Recent users' spend report: first order chosen among orders that have lines
-- (NULL order time first, ties kept); first 100 users by name.
WITH recent AS (
    SELECT user_id, username, email FROM shop_users
    WHERE registration_date > DATE '2024-01-01'
),
counted AS (
    SELECT o.user_id, o.order_date, o.status, l.quantity, l.price_per_item
    FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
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
SELECT r.username, r.email,
       CAST(a.total_delivered AS DECIMAL(31,2)) AS total_delivered,
       CAST(a.total_cancelled AS DECIMAL(31,2)) AS total_cancelled,
       CAST(a.items_in_first_order AS BIGINT) AS items_in_first_order
FROM recent r LEFT JOIN agg a ON a.user_id = r.user_id
ORDER BY r.username ASC NULLS FIRST, r.user_id
LIMIT 100
