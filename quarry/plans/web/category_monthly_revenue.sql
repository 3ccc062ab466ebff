WITH lines AS (
  SELECT session_id, hit_number, product_id, any_value(quantity) AS quantity, any_value(revenue) AS revenue
  FROM hit_products GROUP BY session_id, hit_number, product_id
), hits AS (
  SELECT DISTINCT session_id, hit_number, action, hit_ts FROM web_hits
), sold AS (
  SELECT date_trunc('month', h.hit_ts)::DATE AS month, p.category,
    count(DISTINCT (l.session_id, l.hit_number)) AS purchases, coalesce(sum(l.quantity), 0)::BIGINT AS units,
    sum(l.revenue)::DECIMAL(28, 2) AS revenue
  FROM lines l JOIN hits h USING (session_id, hit_number) LEFT JOIN products p USING (product_id)
  WHERE h.action = 'purchase' GROUP BY 1, 2
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS revenue_share FROM sold
