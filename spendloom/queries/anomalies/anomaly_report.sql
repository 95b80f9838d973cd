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
    WINDOW peers AS (PARTITION BY account_id, category)
),
flags AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id ORDER BY round(z, 6) DESC, txn_date, transaction_id
    ) AS flag_rank
    FROM (SELECT DISTINCT * FROM scored WHERE z > 2.5)
),
days AS (
    SELECT account_id, txn_date, sum(amount) AS amount
    FROM usable
    GROUP BY ALL
),
scored_days AS (
    SELECT *,
        CASE WHEN count(*) OVER earlier >= 5 THEN avg(amount) OVER earlier END AS roll_mean,
        CASE WHEN count(*) OVER earlier < 5 THEN NULL
            WHEN min(amount) OVER earlier = max(amount) OVER earlier THEN 0
            ELSE stddev_samp(amount) OVER earlier END AS roll_std,
        (amount - roll_mean) / nullif(roll_std, 0) AS z
    FROM days
    WINDOW earlier AS (
        PARTITION BY account_id ORDER BY txn_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
SELECT account_id, 'transaction' AS detector, txn_date, transaction_id, category, vendor, amount,
    mean AS baseline, z, flag_rank
FROM flags
UNION ALL
SELECT account_id, 'day', txn_date, NULL, NULL, NULL, amount, roll_mean, z,
    row_number() OVER (PARTITION BY account_id ORDER BY round(z, 6) DESC, txn_date)
FROM scored_days
WHERE z > 2
