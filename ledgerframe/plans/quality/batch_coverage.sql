-- Rows per table and expected monthly batch from 2021-09 to 2025-10; missing batches as 0.
WITH c AS (
  SELECT 'customer_sales' AS table_name, source_folder AS batch, COUNT(*) AS rows FROM customer_sales GROUP BY 2
  UNION ALL SELECT 'staff_sales', source_folder, COUNT(*) FROM staff_sales GROUP BY 2
  UNION ALL SELECT 'ledger_entries', source_folder, COUNT(*) FROM ledger_entries GROUP BY 2
  UNION ALL SELECT 'projects', source_folder, COUNT(*) FROM projects GROUP BY 2
  UNION ALL SELECT 'dept_matrix', source_folder, COUNT(*) FROM dept_matrix GROUP BY 2
  UNION ALL SELECT 'billing_balances', source_folder, COUNT(*) FROM billing_balances GROUP BY 2
  UNION ALL SELECT 'stock_levels', source_folder, COUNT(*) FROM stock_levels GROUP BY 2
  UNION ALL SELECT 'alloc_ratios', source_folder, COUNT(*) FROM alloc_ratios GROUP BY 2
  UNION ALL SELECT 'plan_terms', source_folder, COUNT(*) FROM plan_terms GROUP BY 2
),
g AS (
  SELECT t.table_name, CAST(year(m) * 100 + month(m) AS INT) AS batch
  FROM (VALUES ('customer_sales'), ('staff_sales'), ('ledger_entries'), ('projects'), ('dept_matrix'),
               ('billing_balances'), ('stock_levels'), ('alloc_ratios'), ('plan_terms')) t(table_name),
       (SELECT unnest(generate_series(DATE '2021-09-01', DATE '2025-10-01', INTERVAL 1 MONTH)) AS m)
)
SELECT g.table_name, g.batch, COALESCE(c.rows, 0) AS rows, COALESCE(c.rows, 0) = 0 AS missing
FROM g LEFT JOIN c ON c.table_name = g.table_name AND c.batch = g.batch
