WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
weekdays AS (
    SELECT account_id, dayname(txn_date) AS weekday_name, isodow(txn_date) AS weekday_no,
        sum(amount) AS spent, count(DISTINCT txn_date) AS spend_days
    FROM usable
    GROUP BY ALL
),
leaders AS (
    SELECT account_id, isodow(txn_date) AS weekday_no, category, sum(amount) AS category_spent
    FROM usable
    GROUP BY account_id, weekday_no, category
    QUALIFY row_number() OVER (
        PARTITION BY account_id, weekday_no ORDER BY category_spent DESC, category
    ) = 1
)
SELECT account_id, weekday_name, spent, spend_days, spent / spend_days AS spent_per_day,
    row_number() OVER (PARTITION BY account_id ORDER BY spent DESC, weekday_no) AS spend_rank,
    category AS top_category, category_spent AS top_category_spent
FROM weekdays JOIN leaders USING (account_id, weekday_no)
