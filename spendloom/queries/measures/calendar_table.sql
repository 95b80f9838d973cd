WITH calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(txn_date)), 1, 1), make_date(year(max(txn_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM spend_ledger
)
SELECT calendar_date, year(calendar_date) AS year_no, month(calendar_date) AS month_no,
    date_trunc('month', calendar_date)::DATE AS month_start,
    strftime(calendar_date, '%Y-%m') AS month_key, strftime(calendar_date, '%b %Y') AS month_label,
    dayname(calendar_date) AS weekday_name, isodow(calendar_date) - 1 AS weekday_no
FROM calendar
