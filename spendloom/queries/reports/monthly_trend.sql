WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, sum(amount) AS spent,
        coalesce(first(budget_allocated ORDER BY txn_date, transaction_id), 0) AS budget
    FROM usable
    GROUP BY ALL
)
SELECT account_id, month_start, sum(spent) AS spent, sum(budget) AS budget
FROM cells
GROUP BY ALL
