-- Department monthly sales beside the same department twelve calendar months earlier.
WITH d AS (SELECT DISTINCT * FROM customer_sales),
m AS (
  SELECT sales_accounting_period AS month, department_code,
         SUM(sales_actual) AS sales, SUM(gross_profit_actual) AS gross_profit
  FROM d WHERE (branch_code // 10) % 10 IN (1, 2, 3)
  GROUP BY ALL
)
SELECT a.month, a.department_code, a.sales, a.gross_profit,
       p.sales AS prior_year_sales, p.gross_profit AS prior_year_gross_profit
FROM m a LEFT JOIN m p
  ON p.month + INTERVAL 12 MONTH = a.month AND p.department_code IS NOT DISTINCT FROM a.department_code
