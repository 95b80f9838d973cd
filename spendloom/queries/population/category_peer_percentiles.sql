WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
totals AS (
    SELECT account_id, category, (sum(amount) * 100)::HUGEINT AS cents FROM usable GROUP BY ALL
),
activity AS (
    SELECT account_id, count(DISTINCT month_start) AS months FROM usable GROUP BY ALL
),
rates AS (
    SELECT account_id, category,
        (sign(cents) * ((2 * abs(cents) + months) // (2 * months)))::DECIMAL(28, 0) * 0.01
            AS burn_rate
    FROM totals JOIN activity USING (account_id)
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS peers,
        cume_dist() OVER (PARTITION BY category ORDER BY burn_rate) AS percentile
    FROM rates
)
SELECT *, min(burn_rate) FILTER (percentile >= 0.5) OVER (PARTITION BY category) AS peer_median
FROM placed
