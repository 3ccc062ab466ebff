-- Monthly cohorts by first session and the share active in each later month.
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
a AS (SELECT DISTINCT visitor_id, CAST(date_trunc('month', started_at) AS DATE) AS month FROM s),
c AS (SELECT visitor_id, MIN(month) AS cohort_month FROM a GROUP BY visitor_id),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
o AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
           COUNT(*) AS active_visitors
    FROM a JOIN c USING (visitor_id) GROUP BY 1, 2
)
SELECT o.cohort_month, o.month_offset, CAST(z.cohort_size AS BIGINT) AS cohort_size,
       CAST(o.active_visitors AS BIGINT) AS active_visitors,
       o.active_visitors / z.cohort_size AS retention
FROM o JOIN z USING (cohort_month)
