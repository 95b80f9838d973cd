WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(txn_date)), 1, 1), make_date(year(max(txn_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM usable
)
SELECT calendar_date, dayname(calendar_date) AS weekday_name, count(account_id) AS txns,
    count(DISTINCT account_id) AS active_accounts, coalesce(sum(amount), 0) AS spent
FROM calendar LEFT JOIN usable ON txn_date = calendar_date
GROUP BY calendar_date
