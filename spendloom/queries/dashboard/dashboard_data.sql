WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
sliced AS (
    SELECT false AS is_all, * FROM usable
    UNION ALL
    SELECT true, * REPLACE (NULL AS payment_method) FROM usable
),
slices AS (
    SELECT DISTINCT account_id, is_all, payment_method FROM sliced
),
by_month AS (
    SELECT account_id, is_all, payment_method, month_start, txn_date, amount FROM sliced
    UNION ALL
    SELECT account_id, is_all, payment_method, month_start, NULL, 0
    FROM slices JOIN (SELECT DISTINCT account_id, month_start FROM usable) USING (account_id)
),
by_category AS (
    SELECT account_id, is_all, payment_method, category, txn_date, amount FROM sliced
    UNION ALL
    SELECT account_id, is_all, payment_method, category, NULL, 0
    FROM slices JOIN (SELECT DISTINCT account_id, category FROM usable) USING (account_id)
),
vendors AS (
    SELECT account_id, is_all, payment_method,
        row_number() OVER (
            PARTITION BY account_id, is_all, payment_method
            ORDER BY sum(amount) DESC, vendor NULLS LAST
        ) AS spend_rank,
        vendor, sum(amount) AS spent
    FROM sliced
    GROUP BY account_id, is_all, payment_method, vendor
    QUALIFY spend_rank <= 10
),
plans AS (
    SELECT account_id, sum(monthly_budget) AS planned FROM budget_plans GROUP BY ALL
)
SELECT account_id, is_all, payment_method, 'month' AS tile, strftime(month_start, '%Y-%m') AS label,
    NULL::VARCHAR AS weekday, sum(amount) AS amount
FROM by_month
GROUP BY account_id, is_all, payment_method, month_start
UNION ALL
SELECT account_id, is_all, payment_method, 'category', category, NULL, sum(amount)
FROM by_category
GROUP BY account_id, is_all, payment_method, category
UNION ALL
SELECT account_id, is_all, payment_method, 'heatmap', category, weekday,
    sum(if(dayname(txn_date) = weekday, amount, 0))
FROM (
    SELECT *, unnest(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']
    ) AS weekday
    FROM by_category
)
GROUP BY account_id, is_all, payment_method, category, weekday
UNION ALL
SELECT account_id, is_all, payment_method, 'vendor', vendor, NULL, spent
FROM vendors
UNION ALL
SELECT account_id, is_all, payment_method, 'budget', NULL, NULL, coalesce(planned, 0)
FROM slices LEFT JOIN plans USING (account_id)
