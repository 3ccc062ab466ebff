-- Reproduction rows flagged when the district is among its workbook's five highest shares.
WITH names(ua, en) AS (
    VALUES ('Гадяцький', 'Hadiach'), ('Зіньківський', 'Zinkiv'), ('Золотоніський', 'Zolotonosha'),
           ('Кобеляцький', 'Kobeliaky'), ('Костянтиноградський', 'Kostiantynohrad'),
           ('Кременчуцький', 'Kremenchuk'), ('Лохвицький', 'Lokhvytsia'), ('Лубенський', 'Lubny'),
           ('Миргородський', 'Myrhorod'), ('Переяславський', 'Pereiaslav'), ('Полтавський', 'Poltava'),
           ('Прилуцький', 'Pryluky'), ('Пирятинський', 'Piryatyn'), ('Роменський', 'Romny'),
           ('Хорольський', 'Khorol'), ('Губернія загалом', 'Governorate total')
),
pop AS (SELECT path, row_idx, col_idx, value FROM census_cells WHERE sheet = 'population'),
marks AS (SELECT path, col_idx FROM pop WHERE row_idx = 1 AND value = 'о.п.'),
cols AS (
    SELECT m.path, m.col_idx FROM marks m
    WHERE m.col_idx < (SELECT MAX(x.col_idx) FROM marks x WHERE x.path = m.path)
),
lab AS (
    SELECT path,
           MIN(row_idx) FILTER (WHERE value = 'Малороссийских козаков') AS part_row,
           MIN(row_idx) FILTER (WHERE value = 'Итого') AS total_row
    FROM pop WHERE col_idx = 0 GROUP BY path
),
base AS (
    SELECT c.path, c.col_idx, h.value AS district_ua, l.part_row, l.total_row,
           pc.value AS part_text, tc.value AS total_text
    FROM cols c
    LEFT JOIN pop h ON h.path = c.path AND h.row_idx = 0 AND h.col_idx = c.col_idx
    LEFT JOIN lab l ON l.path = c.path
    LEFT JOIN pop pc ON pc.path = c.path AND pc.row_idx = l.part_row AND pc.col_idx = c.col_idx
    LEFT JOIN pop tc ON tc.path = c.path AND tc.row_idx = l.total_row AND tc.col_idx = c.col_idx
),
counted AS (
    SELECT path, district_ua,
           CASE WHEN part_row IS NULL THEN NULL WHEN part_text IS NULL THEN 0 WHEN regexp_replace(part_text, '\s', '', 'g') = '-' THEN 0 WHEN regexp_full_match(regexp_replace(part_text, '\s', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(part_text, '\s', '', 'g') AS BIGINT) END AS cossacks,
           CASE WHEN total_row IS NULL THEN NULL WHEN total_text IS NULL THEN 0 WHEN regexp_replace(total_text, '\s', '', 'g') = '-' THEN 0 WHEN regexp_full_match(regexp_replace(total_text, '\s', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(total_text, '\s', '', 'g') AS BIGINT) END AS total
    FROM base
),
shares AS (
    SELECT c.path, c.district_ua, c.cossacks, c.total, n.en AS district,
           CASE WHEN c.total <> 0 THEN CAST(c.cossacks AS DOUBLE) / c.total END AS cossack_share
    FROM counted c LEFT JOIN names n ON n.ua = c.district_ua
),
rep AS (SELECT path, row_idx, col_idx, value FROM census_cells WHERE sheet = 'reproduction'),
rmarks AS (SELECT path, col_idx FROM rep WHERE row_idx = 1 AND value = 'о.с.'),
rcols AS (
    SELECT m.path, m.col_idx FROM rmarks m
    WHERE m.col_idx < (SELECT MAX(x.col_idx) FROM rmarks x WHERE x.path = m.path)
),
last_row AS (SELECT path, MAX(row_idx) AS last_idx FROM rep GROUP BY path),
data_rows AS (
    SELECT r.path, r.row_idx, MAX(r.value) FILTER (WHERE r.col_idx = 0) AS year
    FROM rep r JOIN last_row l ON l.path = r.path
    WHERE r.row_idx >= 2 AND r.row_idx <= l.last_idx - 2
    GROUP BY r.path, r.row_idx
),
long AS (
    SELECT d.path, d.year, h.value AS district_ua, CASE WHEN regexp_full_match(regexp_replace(v.value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v.value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS reproduction, n.en AS district
    FROM data_rows d
    JOIN rcols c ON c.path = d.path
    LEFT JOIN rep h ON h.path = d.path AND h.row_idx = 0 AND h.col_idx = c.col_idx - 2
    LEFT JOIN rep v ON v.path = d.path AND v.row_idx = d.row_idx AND v.col_idx = c.col_idx
    LEFT JOIN names n ON n.ua = h.value
    WHERE d.year IS DISTINCT FROM 'Разом'
),
members AS (
    SELECT path, district_ua FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY path ORDER BY cossack_share DESC, district_ua ASC) AS rn
        FROM shares WHERE cossack_share IS NOT NULL
    ) WHERE rn <= 5
),
series AS (
    SELECT l.path, l.year, l.district_ua, l.reproduction,
           EXISTS (SELECT 1 FROM members m WHERE m.path = l.path AND m.district_ua = l.district_ua) AS highlighted
    FROM long l
),
province AS (
    SELECT v.path, y.value AS year, CASE WHEN regexp_full_match(regexp_replace(v.value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v.value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate
    FROM census_cells v
    JOIN (SELECT path, MAX(col_idx) AS col_idx FROM census_cells WHERE sheet = 'reproduction' AND row_idx = 1 AND value = 'о.с.' GROUP BY path) c
      ON c.path = v.path AND c.col_idx = v.col_idx
    JOIN census_cells y ON y.path = v.path AND y.sheet = 'reproduction' AND y.row_idx = v.row_idx AND y.col_idx = 0
    WHERE v.sheet = 'reproduction' AND v.row_idx >= 2
)
SELECT s.path, s.year, AVG(reproduction) FILTER (highlighted) AS highlighted_avg,
       AVG(reproduction) FILTER (NOT highlighted) AS other_avg, ANY_VALUE(p.rate) AS province_rate
FROM series s LEFT JOIN province p ON p.path = s.path AND p.year = s.year GROUP BY s.path, s.year
