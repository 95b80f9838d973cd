WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
      AND category NOT IN ('Rent', 'Utilities', 'Subscriptions')
),
scored AS (
    SELECT *, count(*) OVER peers AS txns, avg(amount) OVER peers AS mean,
        stddev_samp(amount) OVER peers AS deviation,
        CASE WHEN min(amount) OVER peers < max(amount) OVER peers
            THEN (amount - avg(amount) OVER peers) / stddev_samp(amount) OVER peers END AS z
    FROM usable
    WINDOW peers AS (PARTITION BY category)
)
SELECT DISTINCT transaction_id, account_id, txn_date, category, vendor, amount,
    mean AS cat_mean, deviation AS cat_std, z
FROM scored
WHERE z > 2.5
