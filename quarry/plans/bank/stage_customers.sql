-- Per customer: the row of its latest load; within it the smallest by
-- (full_name, city, segment), NULLs last.
SELECT customer_id, full_name, city, segment, loaded_at AT TIME ZONE 'UTC' AS loaded_at FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC, full_name ASC NULLS LAST, city ASC NULLS LAST, segment ASC NULLS LAST
    ) AS rn
    FROM bank_customers WHERE customer_id IS NOT NULL
) WHERE rn = 1
