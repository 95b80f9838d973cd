WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, vendor, category, month_start
        ORDER BY budget_allocated DESC NULLS LAST
    ) = 1 AS sets_budget
    FROM usable
),
monthly AS (
    SELECT account_id, vendor, month_start, count(*) AS month_txns, sum(amount) AS month_spent,
        count(DISTINCT txn_date) AS month_days,
        coalesce(sum(budget_allocated) FILTER (sets_budget), 0) AS month_budget
    FROM marked
    GROUP BY ALL
)
SELECT account_id, vendor, sum(month_txns)::BIGINT AS txns, count(*) AS months,
    sum(month_days)::BIGINT AS spend_days, sum(month_spent) AS spent,
    spent / txns AS avg_transaction, spent / months AS burn_rate, sum(month_budget) AS budget,
    spent - budget AS variance, coalesce(variance / nullif(budget, 0), 0) AS variance_pct,
    max(month_spent) + coalesce((max(month_spent) - min(month_spent)) / nullif(months - 1, 0), 0)
        AS forecast,
    if(budget > spent AND spent <> 0, (budget - spent) / (spent / spend_days), 0) AS days_left
FROM monthly
GROUP BY account_id, vendor
