WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
marked AS (
    SELECT *, date_trunc('month', posted_at) > month_start AS late FROM usable
)
SELECT account_id, month_start, sum(if(late, 0, amount)) AS spent_at_close,
    count(*) FILTER (late) AS late_txns, sum(amount) FILTER (late) AS late_spent,
    sum(amount) AS spent, max(posted_at)::DATE - last_day(month_start) AS days_open
FROM marked
GROUP BY account_id, month_start
HAVING late_txns > 0
