-- Positive catch-all cells of own-month matrix rows, newest first, first twenty.
SELECT sales_accounting_period AS month, regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code,
  subject_name, others
FROM (SELECT DISTINCT * FROM dept_matrix
      WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
WHERE others > 0
ORDER BY month DESC, code ASC, others DESC LIMIT 20
