WITH usable AS (
    SELECT DISTINCT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
      AND category NOT IN ('Rent', 'Utilities', 'Subscriptions')
)
SELECT transaction_id, account_id, category, posted_at, amount,
    count(*) OVER history AS history_txns, avg(amount) OVER history AS cat_mean,
    CASE WHEN min(amount) OVER history < max(amount) OVER history
        THEN (amount - cat_mean) / stddev_samp(amount) OVER history END AS z
FROM usable
WINDOW history AS (PARTITION BY account_id, category ORDER BY posted_at, transaction_id)
QUALIFY z > 2.5
