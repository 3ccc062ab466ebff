-- Staged transactions with account key, active-customer key and in-range date key.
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
latest AS (
    SELECT customer_id, MAX(loaded_at) AS loaded_at FROM bank_customers
    WHERE customer_id IS NOT NULL GROUP BY customer_id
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
active AS (
    SELECT customer_id, MAX(loaded_at) AS valid_from FROM marked
    WHERE k = 1 OR full_name IS DISTINCT FROM p_name OR city IS DISTINCT FROM p_city
          OR segment IS DISTINCT FROM p_segment
    GROUP BY customer_id
)
SELECT CASE WHEN a.account_number IS NOT NULL
            THEN md5(concat_ws(chr(1), 'account', CAST(a.account_number AS VARCHAR))) END AS account_key,
       CASE WHEN c.customer_id IS NOT NULL
            THEN md5(concat_ws(chr(1), 'customer', CAST(c.customer_id AS VARCHAR),
                               CAST(epoch_us(c.valid_from) AS VARCHAR))) END AS customer_key,
       CASE WHEN CAST(t.txn_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
            THEN CAST(strftime(CAST(t.txn_timestamp AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS BIGINT) END AS date_key,
       t.transaction_id, t.type, t.status, t.amount, t.fee_amount
FROM stg_t t
LEFT JOIN stg_a a ON a.account_number = t.account_number
LEFT JOIN active c ON c.customer_id = a.customer_id
