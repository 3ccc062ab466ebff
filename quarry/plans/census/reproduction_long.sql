-- Wide reproduction sheet as one row per workbook, year row and district column.
WITH names(ua, en) AS (
    VALUES ('Гадяцький', 'Hadiach'), ('Зіньківський', 'Zinkiv'), ('Золотоніський', 'Zolotonosha'),
           ('Кобеляцький', 'Kobeliaky'), ('Костянтиноградський', 'Kostiantynohrad'),
           ('Кременчуцький', 'Kremenchuk'), ('Лохвицький', 'Lokhvytsia'), ('Лубенський', 'Lubny'),
           ('Миргородський', 'Myrhorod'), ('Переяславський', 'Pereiaslav'), ('Полтавський', 'Poltava'),
           ('Прилуцький', 'Pryluky'), ('Пирятинський', 'Piryatyn'), ('Роменський', 'Romny'),
           ('Хорольський', 'Khorol'), ('Губернія загалом', 'Governorate total')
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
)
SELECT path, year, district_ua, reproduction, district FROM long
