WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
actuals AS (
    SELECT account_id, category, sum(amount) AS spent FROM usable GROUP BY ALL
),
activity AS (
    SELECT account_id, count(DISTINCT month_start) AS active FROM usable GROUP BY ALL
)
SELECT account_id, category,
    CASE WHEN spent IS NULL THEN 'unused' WHEN monthly_budget IS NULL THEN 'unbudgeted'
        ELSE 'matched' END AS status,
    coalesce(active, 0) AS months, coalesce(monthly_budget * active, 0) AS planned,
    coalesce(spent, 0) AS actual, actual - planned AS variance
FROM actuals
FULL JOIN budget_plans USING (account_id, category)
LEFT JOIN activity USING (account_id)
