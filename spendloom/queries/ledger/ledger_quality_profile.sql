SELECT account_id, count(*) AS row_count,
    count(*) - count(DISTINCT transaction_id) AS repeated_rows,
    count(*) - count(txn_date) AS null_dates,
    count(*) - count(category) AS null_categories,
    count(*) - count(vendor) AS null_vendors,
    count(*) - count(amount) AS null_amounts,
    count(*) - count(payment_method) AS null_methods,
    count(*) - count(budget_allocated) AS null_budgets,
    count(*) FILTER (txn_date IS NULL OR category IS NULL OR amount IS NULL) AS unusable_rows,
    count(*) FILTER (amount < 0) AS refund_rows,
    count(*) FILTER (posted_at::DATE - txn_date > 7) AS late_rows
FROM spend_ledger
GROUP BY account_id
