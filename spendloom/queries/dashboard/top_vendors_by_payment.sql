WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
sliced AS (
    SELECT false AS is_all, * FROM usable
    UNION ALL
    SELECT true, * REPLACE (NULL AS payment_method) FROM usable
)
SELECT account_id, is_all, payment_method,
    row_number() OVER (
        PARTITION BY account_id, is_all, payment_method
        ORDER BY sum(amount) DESC, vendor NULLS LAST
    ) AS spend_rank,
    vendor, sum(amount) AS spent
FROM sliced
GROUP BY account_id, is_all, payment_method, vendor
QUALIFY spend_rank <= 10
