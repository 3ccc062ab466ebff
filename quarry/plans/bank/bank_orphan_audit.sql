-- Raw accounts whose customer never appears; raw transactions whose account never appears.
SELECT DISTINCT 'bank_accounts' AS child_table, CAST(account_number AS BIGINT) AS child_key,
       CAST(customer_id AS BIGINT) AS missing_parent_id
FROM bank_accounts a
WHERE account_number IS NOT NULL AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT DISTINCT 'bank_txns', CAST(transaction_id AS BIGINT), CAST(account_number AS BIGINT)
FROM bank_txns t
WHERE transaction_id IS NOT NULL AND account_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_number = t.account_number)
