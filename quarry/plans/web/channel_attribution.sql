WITH hits AS (SELECT DISTINCT ON (session_id, hit_number) * FROM web_hits),
sessions AS (
    SELECT session_id, MIN(visitor_id) AS visitor_id, MIN(hit_ts) AS started_at, MIN(channel) AS channel,
           COALESCE(SUM(revenue), 0) AS revenue, BOOL_OR(action = 'purchase') AS converted
    FROM hits GROUP BY session_id),
touches AS (
    SELECT c.session_id, c.revenue, t.channel,
           COUNT(*) OVER (PARTITION BY c.session_id) AS n,
           ROW_NUMBER() OVER (PARTITION BY c.session_id ORDER BY t.started_at, t.session_id) AS place
    FROM sessions c JOIN sessions t ON t.visitor_id = c.visitor_id
     AND (t.started_at, t.session_id) <= (c.started_at, c.session_id)
     AND t.started_at >= c.started_at - INTERVAL 720 HOUR
    WHERE c.converted)
SELECT channel,
       COUNT(*) FILTER (place = 1) AS first_conversions,
       COUNT(*) FILTER (place = n) AS last_conversions,
       SUM(1.0::DOUBLE / n) AS linear_conversions,
       COALESCE(SUM(revenue) FILTER (place = 1), 0)::DECIMAL(38,2) AS first_revenue,
       COALESCE(SUM(revenue) FILTER (place = n), 0)::DECIMAL(38,2) AS last_revenue,
       SUM(revenue::DOUBLE / n) AS linear_revenue
FROM touches GROUP BY channel
