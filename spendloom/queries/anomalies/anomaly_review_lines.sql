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
worded AS (
    SELECT *,
        format('{}${:,}.{:02d}', if(amount < 0, '-', ''), floor(abs(amount))::BIGINT,
            (abs(amount) % 1 * 100)::INTEGER) AS paid,
        format('${}{:,}', if(round(mean, 6) < 0, '-', ''),
            round_even(abs(round(mean, 6)), 0)::BIGINT) AS usual
    FROM scored
    WHERE z > 2.5
)
SELECT DISTINCT transaction_id, account_id, z,
    regexp_replace(format(
        '{} | {} | {} | {:>11}, usually {:>7}',
        txn_date, category || repeat(' ', 20 - length(category)),
        rpad(coalesce(vendor, ''), 22, ' '), paid, usual
    ), '[\r\n\t]', ' ', 'g') AS line
FROM worded
