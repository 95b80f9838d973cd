WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
totals AS (
    SELECT account_id, category, sum(amount) AS spent FROM usable GROUP BY ALL
)
SELECT *, sum(spent) OVER (PARTITION BY account_id) AS account_spent,
    coalesce(spent / nullif(account_spent, 0), 0) AS share,
    row_number() OVER (PARTITION BY account_id ORDER BY spent DESC, category) AS spend_rank
FROM totals
