-- Daily revenue with percent of total, running total and change from the prior day.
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
d AS (SELECT CAST(started_at AS DATE) AS day, COALESCE(SUM(revenue), 0) AS revenue FROM s GROUP BY 1)
SELECT day, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN SUM(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS pct_of_total,
       CAST(SUM(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total,
       CAST(revenue - LAG(revenue) OVER (ORDER BY day) AS DECIMAL(38,2)) AS change_from_prior
FROM d
