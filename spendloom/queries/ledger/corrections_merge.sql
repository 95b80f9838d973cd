WITH winners AS (
    SELECT *
    FROM ledger_corrections
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT DISTINCT transaction_id, account_id, txn_date, category, vendor, amount, payment_method,
    budget_allocated, 'ledger' AS origin, NULL::BIGINT AS change_id
FROM spend_ledger
WHERE transaction_id NOT IN (SELECT transaction_id FROM winners)
UNION ALL
SELECT transaction_id, account_id, txn_date, category, vendor, amount, payment_method,
    budget_allocated,
    if(transaction_id IN (SELECT transaction_id FROM spend_ledger), 'updated', 'inserted'),
    change_id
FROM winners
WHERE NOT is_delete
