WITH usable AS (
    SELECT DISTINCT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, sum(amount) AS spent, count(*) AS txns,
        coalesce(max(budget_allocated), 0) AS budget
    FROM usable
    GROUP BY ALL
)
SELECT account_id, month_start, sum(txns)::BIGINT AS txns, sum(spent) AS spent,
    sum(budget) AS budget, sum(spent - budget) AS variance,
    count(*) FILTER ((spent - budget) * 10 > budget) AS alert_categories
FROM cells
GROUP BY ALL
