-- Row counts of every table the warehouse build writes.
WITH stg_c AS (
    SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
stg_a AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY account_number
            ORDER BY customer_id ASC NULLS LAST, currency ASC NULLS LAST, open_date ASC NULLS LAST,
                     status ASC NULLS LAST
        ) AS rn
        FROM bank_accounts WHERE account_number IS NOT NULL
    ) WHERE rn = 1 AND status = 'Active'
),
stg_t AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY transaction_id
            ORDER BY account_number ASC NULLS LAST, txn_timestamp ASC NULLS LAST, type ASC NULLS LAST,
                     status ASC NULLS LAST, amount ASC NULLS LAST, fee_amount ASC NULLS LAST
        ) AS rn
        FROM bank_txns WHERE transaction_id IS NOT NULL
    ) WHERE rn = 1 AND status = 'Completed'
),
rep AS (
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
)
SELECT 'stg_customers' AS table_name, CAST((SELECT COUNT(*) FROM stg_c) AS BIGINT) AS row_count
UNION ALL SELECT 'stg_accounts', CAST((SELECT COUNT(*) FROM stg_a) AS BIGINT)
UNION ALL SELECT 'stg_transactions', CAST((SELECT COUNT(*) FROM stg_t) AS BIGINT)
UNION ALL SELECT 'dim_date', CAST(DATE '2030-12-31' - DATE '2020-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'dim_account', CAST((SELECT COUNT(*) FROM stg_a) AS BIGINT)
UNION ALL SELECT 'dim_customer', CAST((
    SELECT COUNT(*) FROM marked
    WHERE k = 1 OR full_name IS DISTINCT FROM p_name OR city IS DISTINCT FROM p_city
          OR segment IS DISTINCT FROM p_segment) AS BIGINT)
UNION ALL SELECT 'fact_transactions', CAST((SELECT COUNT(*) FROM stg_t) AS BIGINT)
