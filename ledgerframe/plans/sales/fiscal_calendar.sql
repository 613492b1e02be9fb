-- Fiscal calendar of every business month in the sales data (fiscal year from September).
SELECT DISTINCT sales_accounting_period AS month,
  CAST(year(sales_accounting_period - INTERVAL 8 MONTH) AS INT) AS fiscal_year,
  CAST(month(sales_accounting_period - INTERVAL 8 MONTH) AS INT) AS fiscal_month,
  make_date(CAST(year(sales_accounting_period - INTERVAL 8 MONTH) AS INT), 9, 1) AS fiscal_start,
  CAST(year(sales_accounting_period) * 100 + month(sales_accounting_period) AS INT) AS yyyymm,
  CAST(year(sales_accounting_period) AS VARCHAR) || '年' || CAST(month(sales_accounting_period) AS VARCHAR) || '月' AS month_label
FROM customer_sales WHERE sales_accounting_period IS NOT NULL
