WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
progress AS (
    SELECT *, max(budget_allocated) OVER cell AS budget,
        sum(amount) OVER (cell ORDER BY txn_date) AS to_date
    FROM usable
    WINDOW cell AS (PARTITION BY account_id, category, month_start)
)
SELECT account_id, category, month_start, budget,
    min(txn_date) FILTER (to_date > budget) AS breach_date,
    first(to_date ORDER BY txn_date) FILTER (to_date > budget) AS spent_at_breach,
    min(txn_date) FILTER (to_date * 10 > budget::DECIMAL(28, 2) * 11) AS alert_date,
    sum(amount) AS spent
FROM progress
GROUP BY ALL
HAVING breach_date IS NOT NULL
