WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
months AS (
    SELECT account_id, month_start,
        sum(if(category IN ('Rent', 'Utilities', 'Subscriptions'), amount, 0)) AS fixed_spent,
        sum(if(category IN ('Rent', 'Utilities', 'Subscriptions'), 0, amount)) AS variable_spent
    FROM usable
    GROUP BY ALL
)
SELECT months.*, coalesce(fixed_spent / nullif(fixed_spent + variable_spent, 0), 0) AS fixed_share,
    coalesce(monthly_cap, 2200) - fixed_spent AS cap_after_fixed
FROM months LEFT JOIN accounts USING (account_id)
