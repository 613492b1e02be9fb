-- Staff monthly and fiscal-year-to-date sales and gross profit.
WITH d AS (SELECT DISTINCT * FROM staff_sales WHERE staff_code IS NOT NULL),
m AS (
  SELECT staff_code, sales_accounting_period AS month,
         SUM(sales_actual) AS sales, SUM(gross_profit_actual) AS gross_profit
  FROM d GROUP BY ALL
)
SELECT staff_code, month, CAST(year(month - INTERVAL 8 MONTH) AS INT) AS fiscal_year, sales, gross_profit,
  CAST(SUM(sales) OVER w AS BIGINT) AS ytd_sales, CAST(SUM(gross_profit) OVER w AS BIGINT) AS ytd_gross_profit
FROM m
WINDOW w AS (PARTITION BY staff_code, year(month - INTERVAL 8 MONTH) ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
