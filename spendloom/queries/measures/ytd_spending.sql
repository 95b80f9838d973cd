WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
spine AS (
    SELECT account_id, category,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM usable
    GROUP BY account_id, category
),
months AS (
    SELECT account_id, category, month_start, coalesce(sum(amount), 0) AS spent
    FROM spine LEFT JOIN usable USING (account_id, category, month_start)
    GROUP BY ALL
)
SELECT *, sum(spent) OVER (PARTITION BY account_id, category ORDER BY month_start) AS cumulative,
    sum(spent) OVER (
        PARTITION BY account_id, category, year(month_start) ORDER BY month_start
    ) AS year_to_date
FROM months
