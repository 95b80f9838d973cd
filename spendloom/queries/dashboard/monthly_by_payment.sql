WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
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
    SELECT account_id, is_all, payment_method, month_start, txn_date, amount FROM sliced
    UNION ALL
    SELECT account_id, is_all, payment_method, month_start, NULL, 0
    FROM slices JOIN (SELECT DISTINCT account_id, month_start FROM usable) USING (account_id)
)
SELECT account_id, is_all, payment_method, month_start, sum(amount) AS spent
FROM padded
GROUP BY ALL
