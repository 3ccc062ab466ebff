-- Revenue per channel and country with the channel's revenue over all countries.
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
p AS (SELECT channel, country, SUM(revenue) AS revenue FROM s GROUP BY channel, country),
t AS (SELECT channel, SUM(revenue) AS channel_revenue FROM s GROUP BY channel)
SELECT p.channel, p.country, CAST(p.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(t.channel_revenue AS DECIMAL(38,2)) AS channel_revenue,
       CASE WHEN t.channel_revenue <> 0 THEN CAST(p.revenue AS DOUBLE) / CAST(t.channel_revenue AS DOUBLE) END
           AS revenue_share
FROM p LEFT JOIN t ON p.channel IS NOT DISTINCT FROM t.channel
