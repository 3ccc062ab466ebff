-- Clean game records per parsed release year.
WITH clean AS (
    SELECT app_details.data.release_date.date AS t FROM app_crawl
    WHERE appid IS NOT NULL AND app_details.success AND app_details.data.name IS NOT NULL
),
parsed AS (
    SELECT CASE
             WHEN regexp_full_match(t, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}')
               THEN try_strptime(t, '%b %d, %Y')
             WHEN regexp_full_match(t, '[0-9]{1,2} [A-Z][a-z]{2}, [0-9]{4}')
               THEN try_strptime(t, '%d %b, %Y')
           END AS d
    FROM clean
)
SELECT CAST(year(d) AS INTEGER) AS release_year, CAST(COUNT(*) AS BIGINT) AS games_count
FROM parsed WHERE d IS NOT NULL GROUP BY 1
