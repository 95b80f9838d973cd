WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, sum(amount) AS spent, count(*) AS txns,
        count(DISTINCT txn_date) AS days,
        coalesce(max(budget_allocated), 0) AS budget
    FROM usable
    GROUP BY ALL
),
periods AS (
    SELECT account_id, category, grain, date_trunc(grain, month_start)::DATE AS period_start,
        sum(spent) AS spent, sum(txns) AS txns, sum(days) AS days, sum(budget) AS budget,
        count(*) AS months, min(spent) AS least, max(spent) AS most
    FROM (SELECT *, unnest(['month', 'year']) AS grain FROM cells)
    GROUP BY ALL
),
context AS (
    SELECT *, sum(spent) OVER (PARTITION BY account_id, grain, period_start) AS period_spent,
        sum(spent) OVER (
            series RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
        ) AS previous,
        sum(spent) OVER series AS cumulative
    FROM periods
    WINDOW series AS (PARTITION BY account_id, category, grain ORDER BY period_start)
)
SELECT account_id, category, grain, period_start, spent, spent / txns AS avg_transaction,
    spent / months AS burn_rate, budget, spent - budget AS variance,
    coalesce((spent - budget) / nullif(budget, 0), 0) AS variance_pct,
    if(grain = 'month', coalesce((spent - previous) / nullif(previous, 0), 0), NULL) AS mom_change,
    cumulative, coalesce(spent / nullif(period_spent, 0), 0) AS share,
    most + coalesce((most - least) / nullif(months - 1, 0), 0) AS forecast,
    if(budget > spent AND spent <> 0, (budget - spent) / (spent / days), 0) AS days_left
FROM context
