-- Sessions and revenue per month, channel and country beside those of the month before.
WITH h AS (SELECT DISTINCT ON (session_id, hit_number) * REPLACE (hit_ts AT TIME ZONE 'UTC' AS hit_ts) FROM web_hits),
s AS (
    SELECT CAST(date_trunc('month', MIN(hit_ts)) AS DATE) AS month, MIN(channel) AS channel, MIN(country) AS country, SUM(revenue) AS revenue
    FROM h GROUP BY session_id
),
g AS (SELECT month, channel, country, COUNT(*) AS sessions, COALESCE(SUM(revenue), 0) AS revenue FROM s GROUP BY ALL),
p AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, channel, country, sessions, revenue FROM g),
k AS (SELECT month, channel, country FROM g UNION SELECT month, channel, country FROM p)
SELECT k.month, k.channel, k.country, COALESCE(g.sessions, 0) AS sessions, COALESCE(p.sessions, 0) AS prior_sessions,
       CAST(COALESCE(g.revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(COALESCE(p.revenue, 0) AS DECIMAL(38,2)) AS prior_revenue,
       CAST(COALESCE(g.revenue, 0) - COALESCE(p.revenue, 0) AS DECIMAL(38,2)) AS revenue_change,
       (COALESCE(g.sessions, 0) - p.sessions) * CAST(p.revenue AS DOUBLE) / p.sessions AS traffic_effect
FROM k
LEFT JOIN g ON g.month = k.month AND g.channel IS NOT DISTINCT FROM k.channel AND g.country IS NOT DISTINCT FROM k.country
LEFT JOIN p ON p.month = k.month AND p.channel IS NOT DISTINCT FROM k.channel AND p.country IS NOT DISTINCT FROM k.country
WHERE k.month > (SELECT MIN(month) FROM g) AND k.month <= (SELECT MAX(month) FROM g)
