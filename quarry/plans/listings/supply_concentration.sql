-- Listing count, share of all listings and rank per neighbourhood.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) AS rn
        FROM listing_scrapes
    ) WHERE rn = 1
),
c AS (SELECT neighbourhood, COUNT(*) AS listings FROM latest GROUP BY neighbourhood)
SELECT neighbourhood, CAST(listings AS BIGINT) AS listings,
       listings / SUM(listings) OVER () AS share,
       CAST(RANK() OVER (ORDER BY listings DESC) AS INTEGER) AS supply_rank
FROM c
