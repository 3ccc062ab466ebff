-- NULL, repeated and conflicting keys of the raw bank tables (customers per load).
WITH c AS (
    SELECT customer_id AS k, loaded_at, COUNT(*) AS n,
           COUNT(DISTINCT (customer_id, full_name, city, segment, loaded_at)) AS variants
    FROM bank_customers GROUP BY customer_id, loaded_at
),
a AS (
    SELECT account_number AS k, COUNT(*) AS n,
           COUNT(DISTINCT (account_number, customer_id, currency, open_date, status)) AS variants
    FROM bank_accounts GROUP BY account_number
),
t AS (
    SELECT transaction_id AS k, COUNT(*) AS n,
           COUNT(DISTINCT (transaction_id, account_number, txn_timestamp, type, status, amount,
                           fee_amount)) AS variants
    FROM bank_txns GROUP BY transaction_id
)
SELECT 'bank_customers' AS table_name, 'null_key' AS rule,
       CAST(COALESCE((SELECT SUM(n) FROM c WHERE k IS NULL), 0) AS BIGINT) AS violations
UNION ALL SELECT 'bank_customers', 'repeated_key',
       CAST(COALESCE((SELECT SUM(n) FROM c WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
UNION ALL SELECT 'bank_customers', 'conflicting_key',
       CAST((SELECT COUNT(*) FROM c WHERE k IS NOT NULL AND variants > 1) AS BIGINT)
UNION ALL SELECT 'bank_accounts', 'null_key',
       CAST(COALESCE((SELECT SUM(n) FROM a WHERE k IS NULL), 0) AS BIGINT)
UNION ALL SELECT 'bank_accounts', 'repeated_key',
       CAST(COALESCE((SELECT SUM(n) FROM a WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
UNION ALL SELECT 'bank_accounts', 'conflicting_key',
       CAST((SELECT COUNT(*) FROM a WHERE k IS NOT NULL AND variants > 1) AS BIGINT)
UNION ALL SELECT 'bank_txns', 'null_key',
       CAST(COALESCE((SELECT SUM(n) FROM t WHERE k IS NULL), 0) AS BIGINT)
UNION ALL SELECT 'bank_txns', 'repeated_key',
       CAST(COALESCE((SELECT SUM(n) FROM t WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
UNION ALL SELECT 'bank_txns', 'conflicting_key',
       CAST((SELECT COUNT(*) FROM t WHERE k IS NOT NULL AND variants > 1) AS BIGINT)
