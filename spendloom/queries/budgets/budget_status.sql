WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, sum(amount) AS spent,
        coalesce(max(budget_allocated), 0) AS budget
    FROM usable
    GROUP BY ALL
)
SELECT *, spent - budget AS variance, coalesce(variance / nullif(budget, 0), 0) AS variance_pct,
    variance > 0 AS over_budget, variance * 10 > budget AS alert
FROM cells
