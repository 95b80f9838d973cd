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
)
SELECT file_id, count(*) FILTER (verdict = 'skipped') AS skipped_lines,
    count(*) FILTER (verdict = 'good') AS good_lines,
    count(*) FILTER (verdict NOT IN ('skipped', 'good')) AS bad_lines,
    sum(if(verdict = 'good', try_cast(fields[5] AS DECIMAL(18, 2)), 0)) AS spent
FROM checked
GROUP BY file_id
