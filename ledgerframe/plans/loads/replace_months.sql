-- Earlier batches outside the delivered months, plus the delivered rows of those months.
WITH n AS (SELECT * FROM billing_balances WHERE source_folder IN (202403, 202404)),
e AS (SELECT * FROM billing_balances WHERE source_folder < 202403)
SELECT * FROM e WHERE sales_month NOT IN (SELECT DISTINCT sales_month FROM n)
UNION ALL
SELECT * FROM n
