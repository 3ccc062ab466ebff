-- Per customer load: customers whose first version it opened, customers it changed,
-- and how many changed each attribute (compared with their previous version).
WITH rep AS (
    SELECT customer_id, loaded_at, full_name, city, segment FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY customer_id, loaded_at
            ORDER BY full_name ASC NULLS LAST, city ASC NULLS LAST, segment ASC NULLS LAST
        ) AS rn
        FROM bank_customers WHERE customer_id IS NOT NULL
    ) WHERE rn = 1
),
marked AS (
    SELECT *, LAG(full_name) OVER w AS p_name, LAG(city) OVER w AS p_city,
           LAG(segment) OVER w AS p_segment, ROW_NUMBER() OVER w AS k
    FROM rep WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
),
versions AS (
    SELECT * FROM marked
    WHERE k = 1 OR full_name IS DISTINCT FROM p_name OR city IS DISTINCT FROM p_city
          OR segment IS DISTINCT FROM p_segment
),
v AS (
    SELECT *, LAG(full_name) OVER w AS v_name, LAG(city) OVER w AS v_city,
           LAG(segment) OVER w AS v_segment, ROW_NUMBER() OVER w AS vk
    FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       CAST(COUNT(*) FILTER (WHERE vk = 1) AS BIGINT) AS new_customers,
       CAST(COUNT(*) FILTER (WHERE vk > 1) AS BIGINT) AS changed_customers,
       CAST(COUNT(*) FILTER (WHERE vk > 1 AND full_name IS DISTINCT FROM v_name) AS BIGINT) AS name_changes,
       CAST(COUNT(*) FILTER (WHERE vk > 1 AND city IS DISTINCT FROM v_city) AS BIGINT) AS city_changes,
       CAST(COUNT(*) FILTER (WHERE vk > 1 AND segment IS DISTINCT FROM v_segment) AS BIGINT) AS segment_changes
FROM v GROUP BY 1
