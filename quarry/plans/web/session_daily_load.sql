WITH arrived AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM web_hits),
hits AS (SELECT session_id, hit_number, MIN(batch_date) AS batch_date, ARG_MIN(revenue, received_at) AS revenue FROM arrived GROUP BY ALL),
opened AS (SELECT session_id, MIN(batch_date) AS first_date FROM arrived GROUP BY session_id),
seen AS (
    SELECT batch_date, COUNT(*) AS deliveries, COUNT(DISTINCT session_id) FILTER (batch_date = first_date) AS sessions_opened,
           COUNT(DISTINCT session_id) FILTER (batch_date > first_date) AS sessions_reopened
    FROM arrived JOIN opened USING (session_id) GROUP BY batch_date),
gained AS (SELECT batch_date, COUNT(*) AS new_hits, SUM(revenue) AS revenue FROM hits GROUP BY batch_date)
SELECT batch_date, deliveries, COALESCE(new_hits, 0) AS new_hits, sessions_opened, sessions_reopened,
       COALESCE(revenue, 0)::DECIMAL(28,2) AS revenue_added,
       SUM(sessions_opened) OVER (ORDER BY batch_date)::BIGINT AS sessions_total
FROM seen LEFT JOIN gained USING (batch_date)
