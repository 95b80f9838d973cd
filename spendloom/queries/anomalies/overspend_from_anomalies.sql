WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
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
)
SELECT account_id, category, month_start, sum(amount) AS spent, max(budget_allocated) AS budget,
    count(*) FILTER (z > 2.5) AS flagged_txns, sum(if(z > 2.5, amount, 0)) AS flagged_spent,
    spent - flagged_spent <= budget AS explained
FROM scored
GROUP BY account_id, category, month_start
HAVING spent > budget
