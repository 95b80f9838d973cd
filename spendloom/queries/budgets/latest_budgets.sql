WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, category,
    last(budget_allocated ORDER BY txn_date, transaction_id) AS monthly_budget
FROM usable
WHERE budget_allocated IS NOT NULL
GROUP BY ALL
