WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
spine AS (
    SELECT account_id,
        unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE
            AS txn_date
    FROM usable
    GROUP BY account_id
),
days AS (
    SELECT account_id, txn_date AS calendar_date, coalesce(sum(amount), 0) AS spent
    FROM spine LEFT JOIN usable USING (account_id, txn_date)
    GROUP BY ALL
)
SELECT *, sum(spent) OVER (PARTITION BY account_id ORDER BY calendar_date) AS cumulative,
    sum(spent) OVER (
        PARTITION BY account_id, year(calendar_date) ORDER BY calendar_date
    ) AS year_to_date
FROM days
