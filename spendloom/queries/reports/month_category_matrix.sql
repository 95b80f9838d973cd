WITH usable AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start
    FROM spend_ledger
    WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT account_id, month_start,
    sum(if(category = 'Rent', amount, 0)) AS rent,
    sum(if(category = 'Utilities', amount, 0)) AS utilities,
    sum(if(category = 'Subscriptions', amount, 0)) AS subscriptions,
    sum(if(category = 'Food Shopping', amount, 0)) AS food_shopping,
    sum(if(category = 'Eating Out', amount, 0)) AS eating_out,
    sum(if(category = 'Transit', amount, 0)) AS transit,
    sum(if(category = 'Leisure', amount, 0)) AS leisure,
    sum(amount) - rent - utilities - subscriptions - food_shopping - eating_out - transit - leisure
        AS other
FROM usable
GROUP BY account_id, month_start
