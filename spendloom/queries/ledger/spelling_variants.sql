WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
labels AS (
    SELECT unnest(['category', 'vendor', 'payment_method']) AS field,
        unnest([category, vendor, payment_method]) AS spelling, amount
    FROM usable
),
spellings AS (
    SELECT field, spelling, count(*) AS txns, sum(amount) AS spent
    FROM labels
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (
    PARTITION BY field,
        lower(nfc_normalize(trim(regexp_replace(spelling, '[\pZ\x09-\x0D\x85]+', ' ', 'g'), ' ')))
    ORDER BY txns DESC, spelling
) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
