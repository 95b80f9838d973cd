WITH usable AS (
    SELECT DISTINCT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
marked AS (
    SELECT *, month_start = max(month_start) OVER (PARTITION BY account_id) AS in_last_month
    FROM usable
)
SELECT account_id, category, vendor, month_start, count(*) AS charges, sum(amount) AS spent,
    min(txn_date) AS first_date, max(txn_date) AS last_date, in_last_month
FROM marked
WHERE category IN ('Rent', 'Utilities', 'Subscriptions') AND vendor IS NOT NULL AND amount > 0
GROUP BY ALL
HAVING count(*) > 1
