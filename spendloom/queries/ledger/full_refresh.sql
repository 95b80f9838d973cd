WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
published AS (
    SELECT *, category NOT IN ('Rent', 'Utilities', 'Subscriptions') AS is_variable
    FROM usable
    WHERE category <> ''
)
SELECT account_id, unnest(['publish', 'report', 'anomalies', 'forecast', 'dashboard']) AS stage,
    unnest([
        count(*),
        count(DISTINCT month_start),
        count(DISTINCT txn_date) FILTER (is_variable),
        3 * count(DISTINCT category),
        count(DISTINCT month_start) * (1 + count(DISTINCT coalesce(payment_method, '')))
    ]) AS row_count,
    unnest([
        sum(amount), sum(amount), sum(if(is_variable, amount, 0)), NULL, 2 * sum(amount)
    ]) AS spent
FROM published
GROUP BY account_id
