WITH genres AS (
    SELECT DISTINCT appid, genre FROM (
        SELECT appid, unnest(list_transform(app_details.data.genres, lambda g: g.description)) AS genre
        FROM app_crawl WHERE appid IS NOT NULL AND app_details.success AND app_details.data.name IS NOT NULL)
    WHERE genre IS NOT NULL),
reviews AS (
    SELECT appid, COUNT(*) AS n, COUNT(*) FILTER (r.voted_up) AS positive
    FROM (SELECT appid, unnest(review_data.reviews) AS r FROM app_crawl) GROUP BY appid)
SELECT genre, COUNT(*) AS games, COALESCE(SUM(n), 0)::BIGINT AS reviews, COALESCE(SUM(positive), 0)::BIGINT AS positive_reviews,
       SUM(positive)::DOUBLE / NULLIF(SUM(n), 0) AS positive_share
FROM genres LEFT JOIN reviews USING (appid) GROUP BY genre
