-- Reviews per language of game 10; the NULL language row counts non-NULL values (0).
SELECT r.language AS language, CAST(COUNT(r.language) AS BIGINT) AS reviews_language_count
FROM (SELECT unnest(review_data.reviews) AS r FROM app_crawl WHERE appid = 10)
GROUP BY 1
