-- Staged accounts with the surrogate key md5('account' SOH account_number).
SELECT md5(concat_ws(chr(1), 'account', CAST(account_number AS VARCHAR))) AS account_key,
       account_number, customer_id, currency, open_date, status
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY account_number
        ORDER BY customer_id ASC NULLS LAST, currency ASC NULLS LAST, open_date ASC NULLS LAST,
                 status ASC NULLS LAST
    ) AS rn
    FROM bank_accounts WHERE account_number IS NOT NULL
) WHERE rn = 1 AND status = 'Active'
