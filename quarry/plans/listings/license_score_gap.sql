-- Mean review score of licensed against unlicensed listings.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) AS rn
        FROM listing_scrapes
    ) WHERE rn = 1
)
SELECT license IS NOT NULL AND regexp_replace(license, '^\s+|\s+$', '', 'g') <> '' AS licensed,
       CAST(COUNT(*) AS BIGINT) AS listings, CAST(COUNT(review_score) AS BIGINT) AS scored,
       AVG(review_score) AS avg_review_score
FROM latest GROUP BY 1
