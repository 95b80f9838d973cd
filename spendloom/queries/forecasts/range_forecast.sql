WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
months AS (
    SELECT account_id, month_start, sum(amount) AS spent FROM usable GROUP BY ALL
)
SELECT account_id, count(*) AS months, min(spent) AS min_month_spent, max(spent) AS max_month_spent,
    coalesce((max(spent) - min(spent)) / nullif(count(*) - 1, 0), 0) AS slope,
    max(spent) + slope AS forecast
FROM months
GROUP BY account_id
