WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, payment_method, sum(amount) AS spent, count(*) AS txns,
    row_number() OVER (
        PARTITION BY account_id ORDER BY sum(amount) DESC, payment_method NULLS LAST
    ) AS spend_rank
FROM usable
GROUP BY account_id, payment_method
