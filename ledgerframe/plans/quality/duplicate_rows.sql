-- Exact row copies per table and their share of the rows.
WITH c AS (
  SELECT 'customer_sales' AS table_name, (SELECT COUNT(*) FROM customer_sales) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_sales)) AS distinct_rows
  UNION ALL
  SELECT 'staff_sales' AS table_name, (SELECT COUNT(*) FROM staff_sales) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff_sales)) AS distinct_rows
  UNION ALL
  SELECT 'ledger_entries' AS table_name, (SELECT COUNT(*) FROM ledger_entries) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ledger_entries)) AS distinct_rows
  UNION ALL
  SELECT 'projects' AS table_name, (SELECT COUNT(*) FROM projects) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM projects)) AS distinct_rows
  UNION ALL
  SELECT 'project_billings' AS table_name, (SELECT COUNT(*) FROM project_billings) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM project_billings)) AS distinct_rows
  UNION ALL
  SELECT 'sheet_rows' AS table_name, (SELECT COUNT(*) FROM sheet_rows) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sheet_rows)) AS distinct_rows
  UNION ALL
  SELECT 'dept_matrix' AS table_name, (SELECT COUNT(*) FROM dept_matrix) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dept_matrix)) AS distinct_rows
  UNION ALL
  SELECT 'plan_terms' AS table_name, (SELECT COUNT(*) FROM plan_terms) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plan_terms)) AS distinct_rows
  UNION ALL
  SELECT 'billing_balances' AS table_name, (SELECT COUNT(*) FROM billing_balances) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM billing_balances)) AS distinct_rows
  UNION ALL
  SELECT 'interest_rates' AS table_name, (SELECT COUNT(*) FROM interest_rates) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM interest_rates)) AS distinct_rows
  UNION ALL
  SELECT 'stock_levels' AS table_name, (SELECT COUNT(*) FROM stock_levels) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_levels)) AS distinct_rows
  UNION ALL
  SELECT 'alloc_ratios' AS table_name, (SELECT COUNT(*) FROM alloc_ratios) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM alloc_ratios)) AS distinct_rows
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows,
  CASE WHEN rows > 0 THEN (rows - distinct_rows) / rows END AS share
FROM c
