-- Rows against distinct declared keys per table; NULL keys compare equal.
WITH k AS (
  SELECT 'customer_sales' AS table_name, COUNT(*) AS rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT sales_accounting_period, branch_code, department_code, staff_code, customer_code, source_folder FROM customer_sales)) AS distinct_keys
  FROM customer_sales
  UNION ALL SELECT 'staff_sales', COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT sales_accounting_period, staff_code, division_code, source_folder FROM staff_sales)) FROM staff_sales
  UNION ALL SELECT 'projects', COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT property_number, source_folder FROM projects)) FROM projects
  UNION ALL SELECT 'billing_balances', COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT sales_month, branch_code, source_folder FROM billing_balances)) FROM billing_balances
  UNION ALL SELECT 'dept_matrix', COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT sales_accounting_period, code, source_folder FROM dept_matrix)) FROM dept_matrix
  UNION ALL SELECT 'plan_terms', COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT period, branch, item, source_folder FROM plan_terms)) FROM plan_terms
)
SELECT table_name, rows, distinct_keys, rows - distinct_keys AS duplicates FROM k
