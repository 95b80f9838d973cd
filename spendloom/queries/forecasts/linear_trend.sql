WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
months AS (
    SELECT account_id, month_start, sum(amount) AS spent FROM usable GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY month_start) - 1 AS month_index
    FROM months
),
lines AS (
    SELECT account_id, count(*) AS months, max(month_start) AS last_month,
        if(count(*) > 1, regr_slope(spent, month_index), NULL) AS slope,
        if(count(*) > 1, regr_intercept(spent, month_index), NULL) AS intercept,
        arg_min(spent, month_index) AS first_spent
    FROM numbered
    GROUP BY account_id
)
SELECT account_id, months, slope, intercept, 100 * slope / nullif(first_spent, 0) AS slope_pct,
    format(
        '{}{:,}/mo', ['$-', '$', '+$'][2 + sign(round(slope, 6))],
        round_even(abs(round(slope, 6)), 0)::BIGINT
    ) AS slope_label
FROM lines
