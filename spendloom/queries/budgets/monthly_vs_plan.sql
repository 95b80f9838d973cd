WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
months AS (
    SELECT account_id, month_start, sum(amount) AS spent FROM usable GROUP BY ALL
),
plans AS (
    SELECT account_id, sum(monthly_budget) AS planned FROM budget_plans GROUP BY ALL
)
SELECT account_id, month_start, spent, coalesce(planned, 0) AS plan_total,
    coalesce(monthly_cap, 2200) AS monthly_cap, spent - plan_total AS plan_variance,
    spent - coalesce(monthly_cap, 2200) AS cap_variance
FROM months LEFT JOIN plans USING (account_id) LEFT JOIN accounts USING (account_id)
