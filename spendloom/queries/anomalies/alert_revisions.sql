WITH winners AS (
    SELECT *
    FROM ledger_corrections
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
ledgers AS (
    SELECT DISTINCT 'before' AS source, * FROM spend_ledger
    UNION ALL BY NAME
    SELECT DISTINCT 'after' AS source, * FROM spend_ledger ANTI JOIN winners USING (transaction_id)
    UNION ALL BY NAME
    SELECT 'after' AS source, * FROM winners WHERE NOT is_delete
),
usable AS (
    SELECT * FROM ledgers WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
variable AS (
    SELECT * FROM usable WHERE category NOT IN ('Rent', 'Utilities', 'Subscriptions')
),
unusual_rows AS (
    SELECT *
    FROM variable
    WINDOW peers AS (PARTITION BY source, account_id, category)
    QUALIFY min(amount) OVER peers < max(amount) OVER peers
        AND (amount - avg(amount) OVER peers) / stddev_samp(amount) OVER peers > 2.5
),
unusual_days AS (
    SELECT *
    FROM (SELECT source, account_id, txn_date, sum(amount) AS amount FROM variable GROUP BY ALL)
    WINDOW earlier AS (
        PARTITION BY source, account_id ORDER BY txn_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier >= 5 AND min(amount) OVER earlier < max(amount) OVER earlier
        AND (amount - avg(amount) OVER earlier) / stddev_samp(amount) OVER earlier > 2
),
alerts AS (
    SELECT source, account_id, 'transaction' AS kind, txn_date AS alert_date, category,
        transaction_id, amount
    FROM unusual_rows
    UNION ALL
    SELECT source, account_id, 'day', txn_date, NULL, NULL, amount FROM unusual_days
    UNION ALL
    SELECT source, account_id, 'budget', date_trunc('month', txn_date)::DATE, category, NULL,
        sum(amount)
    FROM usable
    GROUP BY ALL
    HAVING sum(amount) > 1.1 * coalesce(max(budget_allocated), 0)::DECIMAL(28, 2)
)
SELECT account_id, kind, alert_date, category, transaction_id,
    if(count(*) = 2, 'kept', if(min(source) = 'after', 'raised', 'withdrawn')) AS status,
    max(amount) FILTER (source = 'before') AS amount_before,
    max(amount) FILTER (source = 'after') AS amount_after
FROM alerts
GROUP BY ALL
