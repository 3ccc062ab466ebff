WITH chosen AS (
    SELECT * FROM bank_txns WHERE transaction_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY account_number NULLS LAST, txn_timestamp NULLS LAST,
        type NULLS LAST, status NULLS LAST, amount NULLS LAST, fee_amount NULLS LAST) = 1)
SELECT ROW_NUMBER() OVER by_time AS entry_no, transaction_id, account_number, txn_timestamp, amount,
       COALESCE(SUM(amount) OVER (by_time ROWS UNBOUNDED PRECEDING), 0)::DECIMAL(38,2) AS running_total
FROM chosen WHERE status = 'Completed'
WINDOW by_time AS (ORDER BY txn_timestamp NULLS LAST, transaction_id)
