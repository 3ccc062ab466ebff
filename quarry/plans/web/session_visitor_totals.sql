-- Each session with its visitor's session count and revenue.
WITH h AS (SELECT DISTINCT ON (session_id, hit_number)
    * REPLACE (hit_ts AT TIME ZONE 'UTC' AS hit_ts, received_at AT TIME ZONE 'UTC' AS received_at) FROM web_hits),
s AS (
    SELECT session_id, MIN(visitor_id) AS visitor_id, MIN(hit_ts) AS started_at,
           MAX(hit_ts) AS ended_at, COUNT(*) AS hits, MIN(channel) AS channel,
           MIN(country) AS country, SUM(revenue) AS revenue,
           bool_or(action = 'purchase') AS converted,
           bool_or(action = 'product_view') AS s1, bool_or(action = 'add_to_cart') AS s2,
           bool_or(action = 'checkout') AS s3, bool_or(action = 'purchase') AS s4
    FROM h GROUP BY session_id
)
SELECT session_id, visitor_id, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(*) OVER (PARTITION BY visitor_id) AS BIGINT) AS visitor_sessions,
       CAST(SUM(revenue) OVER (PARTITION BY visitor_id) AS DECIMAL(38,2)) AS visitor_revenue
FROM s
