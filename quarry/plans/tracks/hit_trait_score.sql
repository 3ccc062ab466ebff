-- Popularity by the number of supposed hit traits.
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
scored AS (
    SELECT popularity,
           CASE WHEN release_date >= DATE '2025-01-01' THEN 1 ELSE 0 END + CASE WHEN album_type = 'album' THEN 1 ELSE 0 END
           + CASE WHEN duration_min >= 3 AND duration_min <= 4 THEN 1 ELSE 0 END + CASE WHEN explicit THEN 1 ELSE 0 END
           + CASE WHEN len(list_intersect(genres, ['pop', 'reggaeton', 'k-pop', 'alt-pop', 'r&b'])) > 0 THEN 1 ELSE 0 END
           + CASE WHEN artist_popularity >= 70 THEN 1 ELSE 0 END AS traits
    FROM clean
)
SELECT CAST(traits AS INTEGER) AS traits, COUNT(*) AS tracks, AVG(popularity) AS avg_popularity,
       COUNT(*) FILTER (popularity >= 70) AS hits, COUNT(*) FILTER (popularity >= 70) / COUNT(*) AS hit_share
FROM scored GROUP BY 1
