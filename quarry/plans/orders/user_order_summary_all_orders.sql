-- Older report form: the first order is the earliest dated order of the user,
-- whether or not it has lines.
WITH recent AS (
    SELECT user_id, username, email FROM shop_users
    WHERE registration_date > DATE '2024-01-01'
),
first_time AS (
    SELECT user_id, MIN(order_date) AS first_date FROM shop_orders
    WHERE user_id IN (SELECT user_id FROM recent) GROUP BY user_id
),
line_rows AS (
    SELECT o.user_id, o.order_date, o.status, l.quantity, l.price_per_item
    FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
    WHERE o.user_id IN (SELECT user_id FROM recent)
),
totals AS (
    SELECT user_id,
           SUM(CASE WHEN status = 'delivered' THEN quantity * price_per_item END) AS total_delivered,
           SUM(CASE WHEN status = 'cancelled' THEN quantity * price_per_item END) AS total_cancelled
    FROM line_rows GROUP BY user_id
),
first_items AS (
    SELECT l.user_id, SUM(l.quantity) AS items
    FROM line_rows l JOIN first_time f ON f.user_id = l.user_id AND l.order_date = f.first_date
    GROUP BY l.user_id
)
SELECT r.username, r.email,
       CAST(t.total_delivered AS DECIMAL(31,2)) AS total_delivered,
       CAST(t.total_cancelled AS DECIMAL(31,2)) AS total_cancelled,
       CAST(fi.items AS BIGINT) AS items_in_first_order
FROM recent r
LEFT JOIN totals t ON t.user_id = r.user_id
LEFT JOIN first_items fi ON fi.user_id = r.user_id
ORDER BY r.username ASC NULLS FIRST, r.user_id
LIMIT 100
