WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, category,
    coalesce(avg(amount) FILTER (dayname(txn_date) = 'Monday'), 0) AS monday,
    coalesce(avg(amount) FILTER (dayname(txn_date) = 'Tuesday'), 0) AS tuesday,
    coalesce(avg(amount) FILTER (dayname(txn_date) = 'Wednesday'), 0) AS wednesday,
    coalesce(avg(amount) FILTER (dayname(txn_date) = 'Thursday'), 0) AS thursday,
    coalesce(avg(amount) FILTER (dayname(txn_date) = 'Friday'), 0) AS friday,
    coalesce(avg(amount) FILTER (dayname(txn_date) = 'Saturday'), 0) AS saturday,
    coalesce(avg(amount) FILTER (dayname(txn_date) = 'Sunday'), 0) AS sunday
FROM usable
GROUP BY ALL
