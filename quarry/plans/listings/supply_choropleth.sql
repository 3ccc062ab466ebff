-- Listing supply per neighbourhood with a boundary: count, 0-1 position and geometry.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scrape_date DESC) AS rn
        FROM listing_scrapes
    ) WHERE rn = 1
),
c AS (SELECT neighbourhood, COUNT(*) AS listings FROM latest GROUP BY neighbourhood),
b AS (
    SELECT name, geom_type, coordinates FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY feature_idx) AS rn
        FROM area_borders WHERE path = 'borders/neighbourhoods.geojson'
    ) WHERE rn = 1
),
j AS (SELECT c.neighbourhood, c.listings, b.geom_type, b.coordinates FROM c JOIN b ON b.name = c.neighbourhood)
SELECT neighbourhood, CAST(listings AS BIGINT) AS listings,
       CASE WHEN MAX(listings) OVER () <> MIN(listings) OVER ()
            THEN (listings - MIN(listings) OVER ()) / (MAX(listings) OVER () - MIN(listings) OVER ()) END
           ::DOUBLE AS position,
       CASE WHEN geom_type = 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])]
            ELSE CAST(coordinates AS DOUBLE[][][][]) END AS geometry
FROM j
