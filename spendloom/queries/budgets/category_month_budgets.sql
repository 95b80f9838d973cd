WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, category, month_start,
    first(budget_allocated ORDER BY txn_date, transaction_id) AS first_budget,
    max(budget_allocated) AS max_budget, count(DISTINCT budget_allocated) AS distinct_budgets
FROM usable
GROUP BY ALL
