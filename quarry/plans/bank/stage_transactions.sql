-- One row per transaction (smallest by the other columns, NULLs last), then 'Completed' only.
SELECT transaction_id, account_number, txn_timestamp AT TIME ZONE 'UTC' AS txn_timestamp, type, status, amount,
       fee_amount FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY transaction_id
        ORDER BY account_number ASC NULLS LAST, txn_timestamp ASC NULLS LAST, type ASC NULLS LAST,
                 status ASC NULLS LAST, amount ASC NULLS LAST, fee_amount ASC NULLS LAST
    ) AS rn
    FROM bank_txns WHERE transaction_id IS NOT NULL
) WHERE rn = 1 AND status = 'Completed'
