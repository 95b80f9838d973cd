WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
sliced AS (
    SELECT false AS is_all, * FROM usable
    UNION ALL
    SELECT true, * REPLACE (NULL AS payment_method) FROM usable
),
slices AS (
    SELECT DISTINCT account_id, is_all, payment_method FROM sliced
),
padded AS (
    SELECT account_id, is_all, payment_method, category, txn_date, amount FROM sliced
    UNION ALL
    SELECT account_id, is_all, payment_method, category, NULL, 0
    FROM slices JOIN (SELECT DISTINCT account_id, category FROM usable) USING (account_id)
)
SELECT account_id, is_all, payment_method, category,
    coalesce(sum(amount) FILTER (dayname(txn_date) = 'Monday'), 0) AS monday,
    coalesce(sum(amount) FILTER (dayname(txn_date) = 'Tuesday'), 0) AS tuesday,
    coalesce(sum(amount) FILTER (dayname(txn_date) = 'Wednesday'), 0) AS wednesday,
    coalesce(sum(amount) FILTER (dayname(txn_date) = 'Thursday'), 0) AS thursday,
    coalesce(sum(amount) FILTER (dayname(txn_date) = 'Friday'), 0) AS friday,
    coalesce(sum(amount) FILTER (dayname(txn_date) = 'Saturday'), 0) AS saturday,
    coalesce(sum(amount) FILTER (dayname(txn_date) = 'Sunday'), 0) AS sunday
FROM padded
GROUP BY ALL
