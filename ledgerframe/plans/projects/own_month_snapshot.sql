-- Balance rows as reported in their own business month.
SELECT * FROM billing_balances WHERE source_folder = year(sales_month) * 100 + month(sales_month)
