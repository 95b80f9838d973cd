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
)
SELECT account_id,
    row_number() OVER (
        PARTITION BY account_id ORDER BY is_all DESC, payment_method NULLS LAST
    ) AS position,
    if(is_all, 'All', payment_method) AS label, is_all
FROM slices
