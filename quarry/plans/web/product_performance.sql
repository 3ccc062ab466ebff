WITH lines AS (
  SELECT session_id, hit_number, product_id, any_value(quantity) AS quantity, any_value(revenue) AS revenue
  FROM hit_products GROUP BY session_id, hit_number, product_id
), hits AS (
  SELECT DISTINCT session_id, hit_number, action, hit_ts FROM web_hits
), used AS (
  SELECT l.*, h.action FROM lines l JOIN hits h USING (session_id, hit_number)
), ids AS (
  SELECT product_id FROM products UNION SELECT product_id FROM used
), counted AS (
  SELECT product_id,
    count(DISTINCT session_id) FILTER (action = 'product_view') AS views,
    count(DISTINCT session_id) FILTER (action = 'add_to_cart') AS carts,
    count(DISTINCT session_id) FILTER (action = 'purchase') AS purchases,
    sum(quantity) FILTER (action = 'purchase') AS units,
    sum(revenue) FILTER (action = 'purchase') AS revenue
  FROM used GROUP BY product_id
), both_steps AS (
  SELECT product_id, count(*) AS n FROM (
    SELECT product_id, session_id FROM used WHERE action = 'product_view'
    INTERSECT SELECT product_id, session_id FROM used WHERE action = 'add_to_cart'
  ) GROUP BY product_id
)
SELECT ids.product_id, p.name, p.category, p.price,
  coalesce(views, 0) AS view_sessions, coalesce(carts, 0) AS cart_sessions, coalesce(purchases, 0) AS purchase_sessions,
  CASE WHEN views > 0 THEN coalesce(n, 0) / views END AS view_to_cart_rate,
  coalesce(units, 0)::BIGINT AS units, revenue::DECIMAL(28, 2) AS revenue
FROM ids LEFT JOIN products p USING (product_id) LEFT JOIN counted USING (product_id) LEFT JOIN both_steps USING (product_id)
