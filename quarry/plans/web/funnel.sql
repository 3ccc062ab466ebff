-- Sessions reaching each step and all earlier ones, with step-to-step rates.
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
),
c AS (
    SELECT COUNT(*) FILTER (WHERE s1) AS n1, COUNT(*) FILTER (WHERE s1 AND s2) AS n2,
           COUNT(*) FILTER (WHERE s1 AND s2 AND s3) AS n3,
           COUNT(*) FILTER (WHERE s1 AND s2 AND s3 AND s4) AS n4
    FROM s
)
SELECT 1 AS step_no, 'product_view' AS action, CAST(n1 AS BIGINT) AS sessions,
       CAST(NULL AS DOUBLE) AS rate_from_previous FROM c
UNION ALL SELECT 2, 'add_to_cart', n2, CASE WHEN n1 > 0 THEN n2 / n1 END FROM c
UNION ALL SELECT 3, 'checkout', n3, CASE WHEN n2 > 0 THEN n3 / n2 END FROM c
UNION ALL SELECT 4, 'purchase', n4, CASE WHEN n3 > 0 THEN n4 / n3 END FROM c
