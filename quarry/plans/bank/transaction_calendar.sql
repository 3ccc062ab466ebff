WITH staged AS (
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
), daily AS (
  SELECT txn_timestamp::DATE AS d, count(*) AS n, sum(amount) AS amount, sum(fee_amount) AS fee FROM staged GROUP BY 1
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date, day(day) AS day_of_month, month(day) AS month_number,
  monthname(day) AS month_name, quarter(day) AS quarter, year(day) AS year, dayofweek(day) + 1 AS day_of_week_number,
  dayname(day) AS day_of_week_name, dayofweek(day) IN (0, 6) AS is_weekend, false AS is_holiday,
  coalesce(n, 0) AS transactions, amount::DECIMAL(28, 2) AS amount_sum, fee::DECIMAL(28, 2) AS fee_sum
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) AS days(day) LEFT JOIN daily ON d = day::DATE
