-- Licensing movement of listings present in both the first and the latest scrape,
-- per neighbourhood of the latest scrape.
WITH d AS (
    SELECT listing_id, scrape_date, neighbourhood,
           license IS NOT NULL AND regexp_replace(license, '^\s+|\s+$', '', 'g') <> '' AS licensed
    FROM (SELECT DISTINCT * FROM listing_scrapes)
),
b AS (SELECT MIN(scrape_date) AS first_day, MAX(scrape_date) AS last_day FROM listing_scrapes),
pairs AS (
    SELECT l.neighbourhood, f.licensed AS was, l.licensed AS now
    FROM d f JOIN d l ON l.listing_id = f.listing_id
    JOIN b ON f.scrape_date = b.first_day AND l.scrape_date = b.last_day AND b.first_day < b.last_day
)
SELECT neighbourhood, CAST(COUNT(*) AS BIGINT) AS listings_in_both,
       CAST(COUNT(*) FILTER (WHERE NOT was AND now) AS BIGINT) AS gained_license,
       CAST(COUNT(*) FILTER (WHERE was AND NOT now) AS BIGINT) AS lost_license,
       CAST(COUNT(*) FILTER (WHERE was AND now) AS BIGINT) AS kept_license,
       CAST(COUNT(*) FILTER (WHERE NOT was AND NOT now) AS BIGINT) AS never_licensed
FROM pairs GROUP BY neighbourhood
