WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, sum(amount) AS spent,
        coalesce(first(budget_allocated ORDER BY txn_date, transaction_id), 0) AS budget
    FROM usable
    GROUP BY ALL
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
),
axis AS (
    SELECT account_id, month_start, month_index, spent FROM numbered
    UNION ALL
    SELECT account_id, (last_month + to_months(step))::DATE, months - 1 + step, NULL
    FROM (SELECT *, unnest([1, 2]) AS step FROM lines)
),
vendors AS (
    SELECT account_id, vendor, sum(amount) AS spent, count(*) AS txns,
        row_number() OVER (
            PARTITION BY account_id ORDER BY sum(amount) DESC, vendor NULLS LAST
        ) AS spend_rank
    FROM usable
    GROUP BY account_id, vendor
    QUALIFY spend_rank <= 12
),
heat AS (
    SELECT account_id, category, weekday, coalesce(avg(amount), 0) AS mean
    FROM (
        SELECT DISTINCT account_id, category, unnest(
            ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']
        ) AS weekday
        FROM cells
    )
    LEFT JOIN (SELECT *, dayname(txn_date) AS weekday FROM usable)
        USING (account_id, category, weekday)
    GROUP BY ALL
),
charts AS (
    SELECT account_id, 'trend' AS report, strftime(month_start, '%Y-%m') AS label,
        ['spent', 'budget'] AS titles, [sum(spent), sum(budget)]::DOUBLE[] AS points
    FROM cells GROUP BY account_id, month_start
    UNION ALL
    SELECT account_id, 'category', category, ['spent'], [sum(spent)]
    FROM cells GROUP BY account_id, category
    UNION ALL
    SELECT account_id, 'budget', category, ['spent', 'budget', 'variance'],
        [sum(spent), sum(budget), sum(spent - budget)]
    FROM cells GROUP BY account_id, category
    UNION ALL
    SELECT account_id, 'heatmap', category, [weekday], [mean] FROM heat
    UNION ALL
    SELECT account_id, 'payment', payment_method, ['spent', 'txns'], [sum(amount), count(*)]
    FROM usable GROUP BY account_id, payment_method
    UNION ALL
    SELECT account_id, 'vendor', vendor, ['spent', 'txns'], [spent, txns] FROM vendors
    UNION ALL
    SELECT account_id, 'burn', strftime(month_start, '%Y-%m'), ['line'],
        [intercept + slope * month_index]
    FROM axis JOIN lines USING (account_id) WHERE months > 1
)
SELECT account_id, report, label, unnest(titles) AS series, unnest(points) AS value
FROM charts
