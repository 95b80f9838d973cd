WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, count(*) AS txns, sum(amount) AS spent
    FROM usable
    WHERE payment_method = 'Bank Card'
    GROUP BY ALL
),
context AS (
    SELECT *, sum(spent) OVER (PARTITION BY account_id, month_start) AS month_spent,
        sum(spent) OVER (
            series RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
        ) AS previous,
        sum(spent) OVER series AS cumulative
    FROM cells
    WINDOW series AS (PARTITION BY account_id, category ORDER BY month_start)
)
SELECT account_id, category, month_start, txns, spent, spent / txns AS avg_transaction,
    coalesce(spent / nullif(month_spent, 0), 0) AS share,
    coalesce((spent - previous) / nullif(previous, 0), 0) AS mom_change, cumulative
FROM context
WHERE category IN ('Eating Out', 'Leisure') AND month_start BETWEEN '2025-01-01' AND '2025-06-30'
