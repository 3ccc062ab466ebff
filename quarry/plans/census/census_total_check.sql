-- Cross-footing of the population sheet: per row, the district columns' sum against the
-- province (last marked) column; '-' and missing cells count 0, other text is unreadable.
WITH pop AS (SELECT path, row_idx, col_idx, value FROM census_cells WHERE sheet = 'population'),
marks AS (SELECT path, col_idx FROM pop WHERE row_idx = 1 AND value = 'о.п.'),
last AS (SELECT path, MAX(col_idx) AS last_col FROM marks GROUP BY path),
vals AS (
    SELECT p.path, p.row_idx, p.col_idx = l.last_col AS province,
           CASE WHEN regexp_replace(p.value, '\s', '', 'g') = '-' THEN 0
                WHEN regexp_full_match(regexp_replace(p.value, '\s', '', 'g'), '[+-]?[0-9]+')
                  THEN TRY_CAST(regexp_replace(p.value, '\s', '', 'g') AS BIGINT) END AS n
    FROM pop p JOIN marks m ON m.path = p.path AND m.col_idx = p.col_idx
    JOIN last l ON l.path = p.path
    WHERE p.row_idx >= 2
),
per_row AS (
    SELECT path, row_idx,
           CAST(COALESCE(SUM(n) FILTER (WHERE NOT province), 0) AS BIGINT) AS district_sum,
           CAST(COALESCE(MAX(n) FILTER (WHERE province), 0) AS BIGINT) AS province_total,
           CAST(COUNT(*) FILTER (WHERE n IS NULL) AS BIGINT) AS unreadable_cells
    FROM vals GROUP BY path, row_idx
)
SELECT r.path, r.row_idx, c.value AS label, r.district_sum, r.province_total,
       r.province_total - r.district_sum AS difference, r.unreadable_cells,
       r.unreadable_cells = 0 AND r.province_total = r.district_sum AS consistent
FROM per_row r LEFT JOIN pop c ON c.path = r.path AND c.row_idx = r.row_idx AND c.col_idx = 0
