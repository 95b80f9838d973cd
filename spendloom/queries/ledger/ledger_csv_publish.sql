WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id,
    printf(
        'TXN-%04d', row_number() OVER (PARTITION BY account_id ORDER BY txn_date, transaction_id)
    ) AS txn_label,
    txn_date, nullif(category, '') AS category, nullif(vendor, '') AS vendor, amount,
    nullif(payment_method, '') AS payment_method, budget_allocated
FROM usable
