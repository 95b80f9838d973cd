WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, sum(amount) AS spent,
        max(budget_allocated) AS budget
    FROM usable
    GROUP BY ALL
),
alerts AS (
    SELECT *, lag(month_start) OVER (PARTITION BY account_id, category ORDER BY month_start)
        IS DISTINCT FROM (month_start - INTERVAL 1 MONTH)::DATE AS starts
    FROM cells
    WHERE (spent - budget) * 10 > budget
),
runs AS (
    SELECT *, count_if(starts) OVER (PARTITION BY account_id, category ORDER BY month_start) AS run
    FROM alerts
)
SELECT account_id, category, min(month_start) AS first_month, max(month_start) AS last_month,
    count(*) AS months, sum(spent - budget) AS overspend
FROM runs
GROUP BY account_id, category, run
HAVING count(*) > 1
