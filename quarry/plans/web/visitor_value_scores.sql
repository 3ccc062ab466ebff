WITH hits AS (SELECT DISTINCT ON (session_id, hit_number) * FROM web_hits),
sessions AS (
    SELECT session_id, MIN(visitor_id) AS visitor_id, MIN(hit_ts) AS started_at, MIN(channel) AS channel,
           MIN(country) AS country, SUM(revenue) AS revenue, BOOL_OR(action = 'purchase') AS converted
    FROM hits GROUP BY session_id),
buyers AS (
    SELECT visitor_id, MAX(started_at) AS last_purchase_at, COUNT(*) AS purchases, COALESCE(SUM(revenue), 0)::DECIMAL(38,2) AS revenue
    FROM sessions WHERE converted GROUP BY visitor_id)
SELECT *, (1 + 5 * (RANK() OVER (ORDER BY last_purchase_at) - 1) // COUNT(*) OVER ())::INT AS recency_score,
       (1 + 5 * (RANK() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER ())::INT AS revenue_score
FROM buyers
