-- Mean reviews per month against mean nightly price, per neighbourhood.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) AS rn
        FROM listing_scrapes
    ) WHERE rn = 1
)
SELECT neighbourhood, CAST(COUNT(*) AS BIGINT) AS listings,
       AVG(reviews_per_month) AS avg_reviews_per_month, AVG(CAST(price AS DOUBLE)) AS avg_price
FROM latest GROUP BY neighbourhood
