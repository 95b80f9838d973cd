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
predictions AS (
    SELECT account_id, target.spent,
        unnest(['last', 'burn_rate', 'line', 'range']) AS method,
        unnest([
            arg_max(past.spent, past.month_index)::DOUBLE,
            avg(past.spent),
            regr_intercept(past.spent, past.month_index)
                + regr_slope(past.spent, past.month_index) * target.month_index,
            max(past.spent) + (max(past.spent) - min(past.spent)) / (count(*) - 1)
        ]) AS predicted
    FROM numbered AS target JOIN numbered AS past USING (account_id)
    WHERE past.month_index < target.month_index AND target.month_index >= 3
    GROUP BY account_id, target.month_index, target.spent
)
SELECT account_id, method, count(*) AS tests, avg(abs(predicted - spent)) AS mae,
    avg(predicted - spent) AS bias
FROM predictions
GROUP BY ALL
