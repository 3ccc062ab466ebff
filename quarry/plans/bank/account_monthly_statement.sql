-- Statement per active account and month, from its first to its last month with transactions.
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
own AS (
    SELECT a.account_number, a.currency, CAST(date_trunc('month', t.txn_timestamp) AS DATE) AS month, t.amount, t.fee_amount
    FROM txns t JOIN accounts a ON a.account_number = t.account_number
    WHERE t.txn_timestamp IS NOT NULL
),
months AS (
    SELECT account_number, currency,
           CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM own GROUP BY account_number, currency
),
totals AS (
    SELECT m.account_number, m.month, m.currency, COUNT(o.month) AS transactions,
           COALESCE(SUM(o.amount) FILTER (WHERE o.amount > 0), 0) AS money_in,
           COALESCE(SUM(o.amount) FILTER (WHERE o.amount < 0), 0) AS money_out,
           COALESCE(SUM(o.fee_amount), 0) AS fees
    FROM months m LEFT JOIN own o ON o.account_number = m.account_number AND o.month = m.month
    GROUP BY m.account_number, m.month, m.currency
)
SELECT account_number, month, currency, transactions,
       SUM(money_in + money_out) OVER w - money_in - money_out AS opening_balance,
       money_in, money_out, fees, SUM(money_in + money_out) OVER w AS closing_balance
FROM totals WINDOW w AS (PARTITION BY account_number ORDER BY month)
