-- Chart labels: totals with thousands separators, shares as whole percents.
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
)
SELECT path, district_ua,
       CASE WHEN total IS NOT NULL THEN format('{:,}', total) END AS total_label,
       CASE WHEN cossack_share IS NOT NULL
            THEN CAST(CAST(round_even(cossack_share * 100.0, 0) AS BIGINT) AS VARCHAR) || '%' END AS share_label
FROM shares
