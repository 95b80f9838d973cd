WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
viewed AS (
    SELECT *, subset & 1 > 0 AS by_month, subset & 2 > 0 AS by_category, subset & 4 > 0 AS by_method
    FROM (SELECT *, unnest(range(8)) AS subset FROM usable)
),
cells AS (
    SELECT by_month, by_category, by_method, account_id, month_start, category,
        if(by_method, payment_method, NULL) AS method, count(*) AS cell_txns,
        sum(amount) AS cell_spent, coalesce(max(budget_allocated), 0) AS cell_budget
    FROM viewed
    GROUP BY ALL
)
SELECT by_month, by_category, by_method, if(by_month, month_start, NULL) AS month_start,
    if(by_category, category, NULL) AS category, method AS payment_method,
    sum(cell_txns)::BIGINT AS txns, sum(cell_spent) AS spent, spent / txns AS avg_transaction,
    count(DISTINCT account_id) AS active_accounts, sum(cell_budget) AS budget,
    spent - budget AS variance
FROM cells
GROUP BY 1, 2, 3, 4, 5, 6
