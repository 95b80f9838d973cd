WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
spine AS (
    SELECT account_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM usable
    GROUP BY account_id
),
months AS (
    SELECT account_id, month_start, coalesce(sum(amount), 0) AS spent
    FROM spine LEFT JOIN usable USING (account_id, month_start)
    GROUP BY ALL
)
SELECT *, lag(spent) OVER (PARTITION BY account_id ORDER BY month_start) AS previous_spent,
    coalesce((spent - previous_spent) / nullif(previous_spent, 0), 0) AS mom_change,
    sign(mom_change) AS arrow
FROM months
