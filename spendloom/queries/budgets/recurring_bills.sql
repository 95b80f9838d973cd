WITH usable AS (
    SELECT DISTINCT *, max(txn_date) OVER (PARTITION BY account_id) AS latest
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
charges AS (
    SELECT *, txn_date - lag(txn_date) OVER bill AS gap, amount - lag(amount) OVER bill AS change
    FROM usable
    WHERE vendor IS NOT NULL AND amount > 0
    WINDOW bill AS (PARTITION BY account_id, category, vendor ORDER BY txn_date, transaction_id)
)
SELECT account_id, category, vendor, count(*) AS charges,
    count(*) FILTER (gap BETWEEN 25 AND 35) AS monthly_gaps,
    min(txn_date) AS first_date, max(txn_date) AS last_date,
    last(amount ORDER BY txn_date, transaction_id) AS last_amount,
    last(change ORDER BY txn_date, transaction_id) AS price_change,
    (last_date + INTERVAL 1 MONTH)::DATE AS next_due, max(latest) - last_date <= 35 AS is_active
FROM charges
GROUP BY account_id, category, vendor
HAVING monthly_gaps >= 3 AND 2 * monthly_gaps >= count(gap)
