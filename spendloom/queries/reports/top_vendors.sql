WITH usable AS (
    SELECT *
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
),
vendors AS (
    SELECT account_id, vendor, sum(amount) AS spent, count(*) AS txns,
        row_number() OVER (
            PARTITION BY account_id ORDER BY sum(amount) DESC, vendor NULLS LAST
        ) AS spend_rank
    FROM usable
    GROUP BY account_id, vendor
    QUALIFY spend_rank <= 12
),
rounded AS (
    SELECT *, if(abs(spent) % 2 = 0.5, floor(abs(spent)), round(abs(spent)))::BIGINT AS dollars
    FROM vendors
)
SELECT account_id, spend_rank, vendor, spent, txns,
    format('${}{:,} ({} txns)', if(spent < 0, '-', ''), dollars, txns) AS label
FROM rounded
