-- One current row per listing: the row of its latest scrape.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) AS rn
        FROM listing_scrapes
    ) WHERE rn = 1
)
SELECT listing_id, scrape_date, neighbourhood, price, reviews_per_month, license, review_score FROM latest
