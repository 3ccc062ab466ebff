-- The 20 most frequent category labels over successfully fetched raw records.
SELECT c.description AS category_name, CAST(COUNT(*) AS BIGINT) AS category_count
FROM (SELECT unnest(app_details.data.categories) AS c FROM app_crawl WHERE app_details.success)
GROUP BY 1
ORDER BY category_count DESC, category_name ASC NULLS FIRST
LIMIT 20
