-- Reviews per UTC month of creation: count, positive share and distinct games reviewed.
WITH r AS (
    SELECT appid, unnest(review_data.reviews) AS r FROM app_crawl
)
SELECT CAST(date_trunc('month', to_timestamp(r.timestamp_created) AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(COUNT(*) FILTER (WHERE r.voted_up) AS BIGINT) AS positive_reviews,
       COUNT(*) FILTER (WHERE r.voted_up) / COUNT(*) AS positive_share,
       CAST(COUNT(DISTINCT appid) AS BIGINT) AS games
FROM r GROUP BY 1
