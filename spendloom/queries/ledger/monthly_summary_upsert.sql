WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, category, month_start, count(*) AS txns, sum(amount) AS spent,
    count(DISTINCT txn_date) AS spend_days, max(budget_allocated) AS budget,
    max(posted_at) AS last_posted_at
FROM usable
GROUP BY ALL
