-- First and latest statement of each restated figure, and how often it was revised.
WITH r AS (
  SELECT 'billing_balances' AS table_name, sales_month AS month, CAST(branch_code AS VARCHAR) AS entity, measure, source_folder, CAST(value AS DECIMAL(38,9)) AS value
  FROM billing_balances UNPIVOT INCLUDE NULLS (value FOR measure IN (current_month_accounts_receivable, unsettled_bill_balance, current_month_sales_balance))
  UNION ALL
  SELECT 'stock_levels', year_month, concat_ws('/', branch, department), category, source_folder, CAST(amount AS DECIMAL(38,9)) FROM stock_levels
  UNION ALL
  SELECT 'plan_terms', period, concat_ws('/', branch, regexp_replace(item, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g')), measure, source_folder, value
  FROM plan_terms UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(unit_|group_a|dept_|branch_total)')))
),
b AS (SELECT table_name, month, entity, measure, source_folder, SUM(value) AS value FROM (SELECT DISTINCT * FROM r) GROUP BY ALL),
w AS (
  SELECT *, source_folder > MIN(source_folder) OVER f AND value IS DISTINCT FROM LAG(value) OVER (f ORDER BY source_folder) AS moved
  FROM b WINDOW f AS (PARTITION BY table_name, month, entity, measure)
),
s AS (
  SELECT table_name, month, entity, measure, MIN(source_folder) AS first_batch, arg_min_null(value, source_folder) AS first_value,
         MAX(source_folder) AS last_batch, arg_max_null(value, source_folder) AS last_value, COUNT(value) AS n, COUNT(*) FILTER (moved) AS revisions
  FROM w GROUP BY ALL
)
SELECT table_name, month, entity, measure, first_batch, first_value, last_batch, last_value, last_value - first_value AS change, revisions
FROM s WHERE n > 0
