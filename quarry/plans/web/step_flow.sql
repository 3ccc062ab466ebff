WITH hits AS (SELECT DISTINCT ON (session_id, hit_number) * FROM web_hits),
moves AS (
    SELECT action, LEAD(action) OVER w AS next_action, epoch_us(LEAD(hit_ts) OVER w) - epoch_us(hit_ts) AS micros
    FROM hits WINDOW w AS (PARTITION BY session_id ORDER BY hit_number))
SELECT action, next_action, COUNT(*) AS moves, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY action) AS share,
       AVG(micros) / 1e6 AS avg_seconds
FROM moves GROUP BY action, next_action
