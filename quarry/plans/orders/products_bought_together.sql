-- Pairs of products that share an order, with their lift over chance.
WITH baskets AS (
    SELECT DISTINCT order_id, product_name AS product FROM order_lines
    WHERE order_id IS NOT NULL AND product_name IS NOT NULL
),
single AS (SELECT product, COUNT(*) AS orders FROM baskets GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
    GROUP BY a.product, b.product
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b
