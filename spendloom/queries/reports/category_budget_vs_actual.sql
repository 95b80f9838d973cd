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
),
totals AS (
    SELECT account_id, category, sum(budget) AS budget, sum(spent) AS actual FROM cells GROUP BY ALL
)
SELECT *, actual - budget AS variance, actual > budget AS over_budget,
    row_number() OVER (PARTITION BY account_id ORDER BY actual, category) AS position
FROM totals
