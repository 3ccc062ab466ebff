-- Unlicensed count and licensed share per neighbourhood, flagged below 60%.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) AS rn
        FROM listing_scrapes
    ) WHERE rn = 1
),
f AS (
    SELECT neighbourhood,
           license IS NOT NULL AND regexp_replace(license, '^\s+|\s+$', '', 'g') <> '' AS licensed
    FROM latest
)
SELECT neighbourhood, CAST(COUNT(*) AS BIGINT) AS listings,
       CAST(COUNT(*) FILTER (WHERE NOT licensed) AS BIGINT) AS unlicensed,
       COUNT(*) FILTER (WHERE licensed) / COUNT(*) AS licensed_share,
       COUNT(*) FILTER (WHERE licensed) / COUNT(*) < 0.6 AS below_threshold
FROM f GROUP BY neighbourhood
