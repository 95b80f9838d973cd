WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
      AND category NOT IN ('Rent', 'Utilities', 'Subscriptions')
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
SELECT account_id, txn_date, amount, roll_mean, z,
    row_number() OVER (PARTITION BY account_id ORDER BY round(z, 6) DESC, txn_date) AS flag_rank
FROM scored_days
WHERE z > 2
