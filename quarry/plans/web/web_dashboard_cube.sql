WITH hits AS (SELECT DISTINCT ON (session_id, hit_number) * FROM web_hits),
sessions AS (
    SELECT session_id, MIN(visitor_id) AS visitor_id, MIN(hit_ts) AS started_at, MIN(channel) AS channel,
           MIN(country) AS country, SUM(revenue) AS revenue, BOOL_OR(action = 'purchase') AS converted
    FROM hits GROUP BY session_id),
dated AS (SELECT *, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month FROM sessions)
SELECT GROUPING(month) = 1 AS all_months, GROUPING(channel) = 1 AS all_channels, GROUPING(country) = 1 AS all_countries,
       month, channel, country, COUNT(*) AS sessions, COUNT(DISTINCT visitor_id) AS visitors,
       COUNT(*) FILTER (converted) AS converted_sessions, SUM(revenue)::DECIMAL(38,2) AS revenue
FROM dated GROUP BY CUBE (month, channel, country)
