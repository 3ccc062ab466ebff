-- Completed transactions per calendar month and the segment of the linked customer version.
WITH stg_t AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY transaction_id
            ORDER BY account_number ASC NULLS LAST, txn_timestamp ASC NULLS LAST, type ASC NULLS LAST,
                     status ASC NULLS LAST, amount ASC NULLS LAST, fee_amount ASC NULLS LAST
        ) AS rn
        FROM bank_txns WHERE transaction_id IS NOT NULL
    ) WHERE rn = 1 AND status = 'Completed'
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
),
versions AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) AS newest
    FROM marked
    WHERE k = 1 OR full_name IS DISTINCT FROM p_name OR city IS DISTINCT FROM p_city
          OR segment IS DISTINCT FROM p_segment
),
fact AS (
    SELECT t.amount, t.fee_amount, v.segment, v.customer_id AS linked,
           CASE WHEN CAST(t.txn_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
                THEN CAST(t.txn_timestamp AT TIME ZONE 'UTC' AS DATE) END AS day
    FROM stg_t t
    LEFT JOIN stg_a a ON a.account_number = t.account_number
    LEFT JOIN versions v ON v.customer_id = a.customer_id AND v.newest = 1
)
SELECT CAST(year(day) AS BIGINT) AS year, CAST(month(day) AS BIGINT) AS month_number, segment,
       CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_sum,
       CAST(SUM(fee_amount) AS DECIMAL(28,2)) AS fee_sum
FROM fact GROUP BY ALL
