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
)
SELECT file_id, line_no, account_id, txn_label, txn_date, category, vendor, amount, payment_method,
    budget_allocated, date_trunc('month', txn_date)::DATE AS month_start,
    strftime(txn_date, '%b %Y') AS month_label
FROM good LEFT JOIN statement_files USING (file_id)
