-- The 20 games with the most flattened review rows.
SELECT appid AS game_id, CAST(COUNT(*) AS BIGINT) AS total_reviews
FROM (SELECT appid, unnest(review_data.reviews) AS r FROM app_crawl)
GROUP BY appid
ORDER BY total_reviews DESC, game_id ASC NULLS FIRST
LIMIT 20
