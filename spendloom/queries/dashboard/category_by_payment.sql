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
),
totals AS (
    SELECT account_id, is_all, payment_method, category, sum(amount) AS spent
    FROM padded
    GROUP BY ALL
),
positions AS (
    SELECT account_id, category,
        row_number() OVER (PARTITION BY account_id ORDER BY spent DESC, category) AS position
    FROM totals
    WHERE is_all
)
SELECT totals.*, coalesce(spent / nullif(sum(spent) OVER slice, 0), 0) AS share, position
FROM totals JOIN positions USING (account_id, category)
WINDOW slice AS (PARTITION BY account_id, is_all, payment_method)
