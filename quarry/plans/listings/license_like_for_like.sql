-- Licensed against unlicensed listings in neighbourhoods that have both, per measure.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) AS rn
        FROM listing_scrapes
    ) WHERE rn = 1
),
v AS (
    SELECT m.measure, neighbourhood, license IS NOT NULL AND regexp_replace(license, '^\s+|\s+$', '', 'g') <> '' AS licensed,
           CASE m.measure WHEN 'price' THEN CAST(price AS DOUBLE) WHEN 'review_score' THEN review_score ELSE reviews_per_month END AS value
    FROM latest CROSS JOIN (VALUES ('review_score'), ('reviews_per_month'), ('price')) m(measure)
),
both_kinds AS (
    SELECT measure, neighbourhood, AVG(value) FILTER (licensed) AS licensed_mean FROM v WHERE value IS NOT NULL
    GROUP BY ALL HAVING bool_or(licensed) AND NOT bool_and(licensed)
),
matched AS (
    SELECT b.measure, b.neighbourhood, b.licensed_mean, v.value FROM both_kinds b
    JOIN v ON v.measure = b.measure AND v.neighbourhood IS NOT DISTINCT FROM b.neighbourhood AND NOT v.licensed AND v.value IS NOT NULL
)
SELECT m.measure, COUNT(DISTINCT COALESCE('n' || neighbourhood, '')) FILTER (value IS NOT NULL) AS neighbourhoods,
       COUNT(value) AS unlicensed_listings, AVG(licensed_mean) AS licensed_avg, AVG(value) AS unlicensed_avg
FROM (VALUES ('review_score'), ('reviews_per_month'), ('price')) m(measure) LEFT JOIN matched USING (measure) GROUP BY 1
