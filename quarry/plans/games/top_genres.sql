-- The 20 most frequent genre labels over successfully fetched raw records.
SELECT g.description AS genre, CAST(COUNT(*) AS BIGINT) AS games_count
FROM (SELECT unnest(app_details.data.genres) AS g FROM app_crawl WHERE app_details.success)
GROUP BY 1
ORDER BY games_count DESC, genre ASC NULLS FIRST
LIMIT 20
