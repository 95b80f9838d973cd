WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, category, vendor, amount, payment_method, txn_date,
    count(DISTINCT transaction_id) AS charges, min(transaction_id) AS first_transaction_id,
    count(DISTINCT txn_date) OVER (PARTITION BY account_id, category, vendor, amount)
        AS days_at_price,
    days_at_price >= 3 AS is_routine, if(is_routine, 0, amount * (charges - 1)) AS overpaid
FROM usable
WHERE vendor IS NOT NULL AND amount > 0
GROUP BY account_id, category, vendor, amount, payment_method, txn_date
QUALIFY charges > 1
