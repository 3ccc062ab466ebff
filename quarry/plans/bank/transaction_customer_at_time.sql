-- Completed transactions with the customer version that was in force at their time.
WITH txns AS (
    SELECT transaction_id, account_number, txn_timestamp AT TIME ZONE 'UTC' AS txn_timestamp, type, status, amount,
           fee_amount FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY transaction_id
            ORDER BY account_number ASC NULLS LAST, txn_timestamp ASC NULLS LAST, type ASC NULLS LAST,
                     status ASC NULLS LAST, amount ASC NULLS LAST, fee_amount ASC NULLS LAST
        ) AS rn
        FROM bank_txns WHERE transaction_id IS NOT NULL
    ) WHERE rn = 1 AND status = 'Completed'
),
accounts AS (
    SELECT account_number, customer_id, currency, open_date, status FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY account_number
            ORDER BY customer_id ASC NULLS LAST, currency ASC NULLS LAST, open_date ASC NULLS LAST,
                     status ASC NULLS LAST
        ) AS rn
        FROM bank_accounts WHERE account_number IS NOT NULL
    ) WHERE rn = 1 AND status = 'Active'
),
history AS (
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
        SELECT *,
               LAG(full_name) OVER w AS p_name, LAG(city) OVER w AS p_city,
               LAG(segment) OVER w AS p_segment, ROW_NUMBER() OVER w AS k
        FROM rep WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
    ),
    starts AS (
        SELECT * FROM marked
        WHERE k = 1 OR full_name IS DISTINCT FROM p_name OR city IS DISTINCT FROM p_city
              OR segment IS DISTINCT FROM p_segment
    )
    SELECT md5(concat_ws(chr(1), 'customer', CAST(customer_id AS VARCHAR),
                         CAST(epoch_us(loaded_at) AS VARCHAR))) AS customer_key,
           customer_id, full_name, city, segment,
           loaded_at AT TIME ZONE 'UTC' AS valid_from,
           COALESCE(LEAD(loaded_at AT TIME ZONE 'UTC') OVER (PARTITION BY customer_id ORDER BY loaded_at),
                    TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
           LEAD(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) IS NULL AS is_active
    FROM starts
)
SELECT t.transaction_id, t.txn_timestamp, t.amount, a.customer_id, h.full_name, h.city, h.segment, h.valid_from
FROM txns t
LEFT JOIN accounts a ON a.account_number = t.account_number
LEFT JOIN history h ON h.customer_id = a.customer_id AND h.valid_from <= t.txn_timestamp AND t.txn_timestamp < h.valid_to
