WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, sum(amount) AS spent,
    count(DISTINCT month_start) AS months, spent / months AS burn_rate,
    count(DISTINCT month(txn_date)) AS month_numbers, spent / month_numbers AS burn_rate_by_month_no
FROM usable
GROUP BY account_id
