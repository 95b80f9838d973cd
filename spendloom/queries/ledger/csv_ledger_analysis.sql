WITH split AS (
    SELECT *,
        line_no = 1 OR line_text IS NULL OR trim(line_text, ' ') = '' AS skipped,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_formed,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM statement_lines
),
checked AS (
    SELECT *,
        CASE WHEN skipped THEN 'skipped'
            WHEN NOT well_formed THEN 'shape'
            WHEN (regexp_full_match(fields[2], '\d{4}-\d\d-\d\d')
                AND year(try_cast(fields[2] AS DATE)) > 0) IS NOT TRUE THEN 'date'
            WHEN fields[3] IS NULL THEN 'category'
            WHEN regexp_full_match(fields[5], '-?\d{1,16}(\.\d\d?)?') IS NOT TRUE THEN 'amount'
            WHEN NOT regexp_full_match(fields[7], '-?\d{1,16}(\.\d\d?)?') THEN 'budget'
            ELSE 'good' END AS verdict
    FROM split
),
good AS (
    SELECT file_id, line_no, fields[1] AS txn_label, try_cast(fields[2] AS DATE) AS txn_date,
        fields[3] AS category, fields[4] AS vendor,
        try_cast(fields[5] AS DECIMAL(18, 2)) AS amount, fields[6] AS payment_method,
        try_cast(fields[7] AS DECIMAL(18, 2)) AS budget_allocated
    FROM checked
    WHERE verdict = 'good'
),
latest AS (
    SELECT account_id, last(file_id ORDER BY uploaded_at, file_id) AS file_id
    FROM statement_files
    GROUP BY account_id
),
usable AS (
    SELECT 'published' AS source, *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category <> '' AND amount IS NOT NULL
    UNION ALL BY NAME
    SELECT 'uploaded' AS source, line_no AS transaction_id, * FROM good JOIN latest USING (file_id)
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
cells AS (
    SELECT source, account_id, date_trunc('month', txn_date)::DATE AS month_start, category,
        sum(amount) AS spent, first(budget_allocated ORDER BY txn_date, transaction_id) AS budget
    FROM usable
    GROUP BY ALL
),
months AS (
    SELECT source, account_id, month_start, sum(spent) AS spent, coalesce(sum(budget), 0) AS budget
    FROM cells
    GROUP BY ALL
)
SELECT *,
    (SELECT coalesce(sum(monthly_budget), 0) FROM budget_plans p WHERE p.account_id = m.account_id)
        AS plan_total,
    (SELECT count(*) FROM unusual_rows u WHERE u.source = m.source AND u.account_id = m.account_id
        AND date_trunc('month', u.txn_date) = m.month_start) AS flagged_txns,
    (SELECT count(*) FROM unusual_days u WHERE u.source = m.source AND u.account_id = m.account_id
        AND date_trunc('month', u.txn_date) = m.month_start) AS flagged_days
FROM months m
