WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, category, count(*) AS txns, sum(amount) AS spent, spent / txns AS cat_mean,
    if(txns > 1 AND min(amount) = max(amount), 0, stddev_samp(amount)) AS cat_std,
    row_number() OVER (PARTITION BY account_id ORDER BY sum(amount) DESC, category) AS spend_rank
FROM usable
GROUP BY account_id, category
