-- Actual sales and gross profit per month, branch, office and department.
WITH d AS (SELECT DISTINCT * FROM customer_sales),
s AS (
  SELECT *, CASE (branch_code // 10) % 10 WHEN 1 THEN '東部' WHEN 2 THEN '西部' WHEN 3 THEN '南部' END AS branch
  FROM d
)
SELECT sales_accounting_period AS month, branch, branch_code, department_code,
       SUM(sales_actual) AS sales, SUM(gross_profit_actual) AS gross_profit, COUNT(*) AS rows
FROM s WHERE branch IS NOT NULL
GROUP BY ALL
