WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, count(*) AS txns, min(txn_date) AS first_date, max(txn_date) AS last_date,
    sum(amount) AS spent, avg(amount) AS avg_transaction, count(DISTINCT txn_date) AS spend_days,
    count(DISTINCT month_start) AS months, count(DISTINCT category) AS categories,
    count(DISTINCT vendor) AS vendors
FROM usable
GROUP BY ROLLUP (account_id)
HAVING count(*) > 0
