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
),
merged_cells AS (
    SELECT account_id, category, month(txn_date), coalesce(max(budget_allocated), 0) AS budget
    FROM usable
    GROUP BY ALL
)
SELECT account_id, spent, budget, spent - budget AS variance,
    coalesce((spent - budget) / nullif(budget, 0), 0) AS variance_pct,
    merged AS budget_by_month_no, spent - merged AS variance_by_month_no
FROM (SELECT account_id, sum(spent) AS spent, sum(budget) AS budget FROM cells GROUP BY ALL)
JOIN (SELECT account_id, sum(budget) AS merged FROM merged_cells GROUP BY ALL) USING (account_id)
