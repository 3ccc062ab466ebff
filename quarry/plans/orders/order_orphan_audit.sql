-- Orders whose user does not exist; order lines whose order does not exist.
SELECT 'shop_orders' AS child_table, CAST(o.order_id AS BIGINT) AS child_key,
       CAST(o.user_id AS BIGINT) AS missing_parent_id
FROM shop_orders o
WHERE o.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
UNION ALL
SELECT 'order_lines', CAST(l.item_id AS BIGINT), CAST(l.order_id AS BIGINT)
FROM order_lines l
WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
