-- Correlation and least-squares line of popularity on artist popularity.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY track_id
        ORDER BY artist ASC NULLS LAST, popularity ASC NULLS LAST, artist_popularity ASC NULLS LAST,
                 release_date ASC NULLS LAST, album_type ASC NULLS LAST, duration_min ASC NULLS LAST,
                 explicit ASC NULLS LAST
    ) AS rn
    FROM track_catalog
),
g AS (
    SELECT track_id, list_sort(list_distinct(list_filter(flatten(list(COALESCE(genres, [])::VARCHAR[])),
                                                    lambda x: x IS NOT NULL))) AS genres
    FROM track_catalog GROUP BY track_id
),
clean AS (
    SELECT r.track_id, r.artist, r.popularity, r.artist_popularity, r.release_date, r.album_type,
           r.duration_min, r.explicit, COALESCE(g.genres, []::VARCHAR[]) AS genres
    FROM ranked r JOIN g USING (track_id)
    WHERE r.rn = 1 AND r.release_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
),
b AS (SELECT CAST(artist_popularity AS DOUBLE) AS x, CAST(popularity AS DOUBLE) AS y FROM clean
      WHERE artist_popularity IS NOT NULL AND popularity IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS n,
       CASE WHEN COUNT(*) >= 2 AND MIN(x) <> MAX(x) AND MIN(y) <> MAX(y) THEN corr(y, x) END AS pearson_r,
       CASE WHEN COUNT(*) >= 2 AND MIN(x) <> MAX(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND MIN(x) <> MAX(x) THEN regr_intercept(y, x) END AS intercept
FROM b
