WITH data AS (
    SELECT path, sheet, CASE WHEN sheet = 'population' THEN regexp_replace(value, '\s', '', 'g') ELSE regexp_replace(value, '^\s+|\s+$', '', 'g') END AS text
    FROM census_cells WHERE row_idx >= 2 AND col_idx >= 1),
kinds AS (
    SELECT path, sheet, CASE
        WHEN sheet = 'population' AND (text = '-' OR regexp_full_match(text, '-?[0-9]+')) THEN 'number'
        WHEN sheet <> 'population' AND regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN 'number'
        WHEN text IN ('-', '', 'н/д') THEN 'missing' ELSE 'unreadable' END AS kind
    FROM data)
SELECT path, sheet, COUNT(*) AS cells, COUNT(*) FILTER (kind = 'number') AS numbers,
       COUNT(*) FILTER (kind = 'missing') AS missing, COUNT(*) FILTER (kind = 'unreadable') AS unreadable
FROM kinds GROUP BY path, sheet
