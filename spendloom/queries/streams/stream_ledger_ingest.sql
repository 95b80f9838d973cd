WITH usable AS (
    SELECT DISTINCT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT *, posted_at::DATE - txn_date AS days_late
FROM usable
