-- Ledger and matrix totals of the income and loss accounts per month, with the graded difference.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
),
x AS (
  SELECT month, code AS account_code, SUM(total) AS matrix_amount FROM m WHERE code IN ('8710', '8730', '8870', '8880') GROUP BY ALL
),
l AS (
  SELECT CAST(date_trunc('month', accounting_month) AS DATE) AS month, CAST(own_account_code AS VARCHAR) AS account_code,
         SUM(CASE WHEN (own_account_code = 8880) = (ledger_kind = 'income') THEN -amount ELSE amount END) AS ledger_amount
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE own_account_code IN (8710, 8730, 8870, 8880) GROUP BY ALL
),
b AS (
  SELECT month, account_code, ledger_amount, matrix_amount, COALESCE(ledger_amount, 0) - COALESCE(matrix_amount, 0) AS difference
  FROM l FULL JOIN x USING (month, account_code) WHERE COALESCE(ledger_amount, matrix_amount) IS NOT NULL
)
SELECT *, CASE WHEN abs(difference) >= 6000 THEN 'large'
               WHEN ledger_amount + matrix_amount IS NOT NULL AND abs(difference) < 1000 THEN 'match'
               ELSE 'mismatch' END AS grade
FROM b
