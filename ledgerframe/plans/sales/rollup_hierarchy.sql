-- Department, office, branch and company subtotals of sales and gross profit.
WITH d AS (SELECT DISTINCT * FROM customer_sales),
s AS (
  SELECT sales_accounting_period AS month, branch_code, department_code, sales_actual, gross_profit_actual,
         CASE (branch_code // 10) % 10 WHEN 1 THEN '東部' WHEN 2 THEN '西部' WHEN 3 THEN '南部' END AS branch
  FROM d
),
a AS (
  SELECT month, branch, branch_code, department_code,
         SUM(sales_actual) AS sales, SUM(gross_profit_actual) AS gross_profit
  FROM s WHERE branch IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT month, 'department' AS level, CAST(branch_code AS VARCHAR) AS parent,
         CAST(department_code AS VARCHAR) AS node, sales, gross_profit FROM a
  UNION ALL
  SELECT month, 'office', branch, CAST(branch_code AS VARCHAR), SUM(sales), SUM(gross_profit)
  FROM a GROUP BY month, branch, branch_code
  UNION ALL
  SELECT month, 'branch', 'all', branch, SUM(sales), SUM(gross_profit) FROM a GROUP BY month, branch
  UNION ALL
  SELECT month, 'company', NULL, 'all', SUM(sales), SUM(gross_profit) FROM a GROUP BY month
)
SELECT month, level, parent, node, CAST(sales AS BIGINT) AS sales, CAST(gross_profit AS BIGINT) AS gross_profit,
       CASE WHEN sales <> 0 THEN gross_profit / sales END AS margin
FROM l
