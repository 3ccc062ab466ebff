-- Per clean game: latest title, review count and positive share.
WITH clean AS (
    SELECT appid AS game_id, app_details.fetched_at AS fetched_at, app_details.data.name AS title
    FROM app_crawl
    WHERE appid IS NOT NULL AND app_details.success AND app_details.data.name IS NOT NULL
),
titles AS (
    SELECT game_id, title FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC NULLS LAST, title ASC) AS rn
        FROM clean
    ) WHERE rn = 1
),
reviews AS (
    SELECT appid, COUNT(*) AS n, COUNT(*) FILTER (WHERE r.voted_up) AS pos
    FROM (SELECT appid, unnest(review_data.reviews) AS r FROM app_crawl) GROUP BY appid
)
SELECT t.game_id, t.title AS game_title,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS reviews,
       CAST(COALESCE(r.pos, 0) AS BIGINT) AS positive_reviews,
       CASE WHEN COALESCE(r.n, 0) > 0 THEN r.pos / r.n END::DOUBLE AS positive_share
FROM titles t LEFT JOIN reviews r ON r.appid = t.game_id
