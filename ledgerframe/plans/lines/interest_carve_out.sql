-- East department interest (9250) less its offices' lagged receivables charge.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
),
par AS (SELECT month, CAST(COALESCE(SUM(CASE WHEN code = '9250' THEN east_department END), 0) AS BIGINT) AS parent FROM m GROUP BY month),
b AS (
  SELECT sales_month + INTERVAL 1 MONTH AS month, branch_code, current_month_accounts_receivable AS receivable
  FROM billing_balances WHERE source_folder = year(sales_month) * 100 + month(sales_month) AND branch_code IN (11, 12, 13)
),
r AS (SELECT year_month AS month, interest_rate FROM interest_rates WHERE category = '売掛金' AND breakdown = '営業' AND branch = '東部'),
c AS (
  SELECT CAST(month AS DATE) AS month, SUM(CAST(receivable * interest_rate AS DECIMAL(38, 9))) AS child FROM (
    SELECT DISTINCT b.month, b.branch_code, b.receivable, r.interest_rate FROM b JOIN r ON r.month = b.month
  ) GROUP BY 1
)
SELECT par.month, par.parent, CAST(COALESCE(c.child, 0) AS DECIMAL(38, 9)) AS child,
  CAST(par.parent - COALESCE(c.child, 0) AS DECIMAL(38, 9)) AS remainder
FROM par LEFT JOIN c ON c.month = par.month
