WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
days AS (
    SELECT DISTINCT account_id, month_start, txn_date AS today,
        dense_rank() OVER (PARTITION BY account_id, month_start ORDER BY txn_date) AS spend_days
    FROM usable
),
categories AS (
    SELECT account_id, today, spend_days, category, sum(amount) AS spent,
        coalesce(max(budget_allocated), 0) AS budget
    FROM days JOIN usable USING (account_id, month_start)
    WHERE txn_date <= today
    GROUP BY ALL
),
totals AS (
    SELECT account_id, today AS txn_date, sum(spent) AS spent, sum(budget) AS budget, spend_days
    FROM categories
    GROUP BY ALL
)
SELECT *, spent / spend_days AS daily_rate,
    if(budget > spent AND spent <> 0, (budget - spent) / daily_rate, 0) AS days_left
FROM totals
