WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, coalesce(sum(amount), 0) AS spent
    FROM (SELECT DISTINCT account_id, category FROM usable)
    JOIN (SELECT DISTINCT account_id, month_start FROM usable) USING (account_id)
    LEFT JOIN usable USING (account_id, category, month_start)
    GROUP BY ALL
),
placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY account_id, category ORDER BY spent) AS kept_to
    FROM cells
)
SELECT account_id, category, count(*) AS months,
    greatest(min(spent) FILTER (kept_to >= 0.8), 0) AS suggested_budget, monthly_budget,
    sum((spent <= monthly_budget)::INTEGER)::INTEGER AS months_within_plan
FROM placed LEFT JOIN budget_plans USING (account_id, category)
GROUP BY ALL
