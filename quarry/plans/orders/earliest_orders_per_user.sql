-- Orders placed at their user's earliest order time, ties kept.
SELECT o.user_id, o.order_id, o.order_date AT TIME ZONE 'UTC' AS order_date, o.status
FROM shop_orders o
WHERE o.user_id IS NOT NULL AND o.order_date IS NOT NULL
  AND o.order_date = (SELECT MIN(i.order_date) FROM shop_orders i WHERE i.user_id = o.user_id)
