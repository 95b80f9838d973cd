WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT row_number() OVER (ORDER BY sum(amount) DESC, vendor NULLS LAST) AS spend_rank, vendor,
    sum(amount) AS spent, count(*) AS txns, spent / txns AS avg_transaction
FROM usable
GROUP BY vendor
