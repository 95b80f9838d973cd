WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
totals AS (
    SELECT account_id, month_start, category, sum(amount) AS spent FROM usable GROUP BY ALL
)
SELECT *,
    coalesce(spent / nullif(sum(spent) OVER (PARTITION BY account_id, month_start), 0), 0) AS share
FROM totals
