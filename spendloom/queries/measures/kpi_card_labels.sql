WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
cells AS (
    SELECT account_id, category, month_start, sum(amount) AS spent,
        coalesce(max(budget_allocated), 0) AS budget
    FROM usable
    GROUP BY ALL
),
months AS (
    SELECT account_id, month_start, (sum(spent) * 100)::HUGEINT AS spent,
        (sum(budget) * 100)::HUGEINT AS budget
    FROM cells
    GROUP BY ALL
),
latest AS (
    SELECT this.*, this.spent - this.budget AS variance, before.spent AS previous
    FROM months AS this
    LEFT JOIN months AS before ON before.account_id = this.account_id
        AND before.month_start = this.month_start - INTERVAL 1 MONTH
    QUALIFY this.month_start = max(this.month_start) OVER (PARTITION BY this.account_id)
),
texts AS (
    SELECT *,
        list_transform([spent, budget, variance], lambda cents: format(
            '{}${:,}.{:02d}', if(cents < 0, '-', ''),
            (abs(cents) // 100)::BIGINT, (abs(cents) % 100)::INTEGER
        )) AS money,
        list_transform([[variance, budget], [spent - previous, previous]], lambda pair: coalesce(
            sign(pair[1]) * sign(pair[2])
                * ((2000 * abs(pair[1]) + abs(pair[2])) // nullif(2 * abs(pair[2]), 0)), 0
        )) AS tenths
    FROM latest
),
percentages AS (
    SELECT *, list_transform(
        tenths, lambda t: if(t < 0, '-', '') || (abs(t) // 10) || '.' || (abs(t) % 10) || '%'
    ) AS percents
    FROM texts
)
SELECT account_id, month_start, money[1] AS spent_label, money[2] AS budget_label,
    money[3] AS variance_label, percents[1] AS variance_pct_label, percents[2] AS mom_label,
    if(variance > 0, 'red', 'green') AS variance_colour,
    if(sign(spent - previous) * sign(previous) > 0, 'red', 'green') AS mom_colour
FROM percentages
