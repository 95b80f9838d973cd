WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
months AS (
    SELECT account_id, month_start, sum(amount) AS spent FROM usable GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY month_start) - 1 AS month_index
    FROM months
),
cells AS (
    SELECT account_id, category, month_start, month_index, coalesce(sum(amount), 0) AS spent
    FROM (SELECT DISTINCT account_id, category FROM usable)
    JOIN numbered USING (account_id)
    LEFT JOIN usable USING (account_id, category, month_start)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN category IN ('Rent', 'Utilities', 'Subscriptions') THEN 'flat'
        WHEN count(DISTINCT spent) OVER (PARTITION BY account_id, category) <= 2 THEN 'flat'
        ELSE 'holt' END AS method
FROM cells
