-- Each expense account's monthly total, the month's total expenses and its share.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
),
a AS (SELECT month, code, SUM(total) AS amount FROM m WHERE code IN ('8331', '8333', '8334', '8335', '8336', '8337', '8338', '8339', '8340', '8341', '8342', '8343', '8344', '8345', '8346', '8347', '8348', '8349', '8350', '8351', '8352', '8353', '8354', '8355', '8356', '8357', '8358', '8359', '8360', '8361', '8362', '8363', '8364') GROUP BY ALL)
SELECT month, code, CAST(amount AS BIGINT) AS amount,
  CAST(SUM(amount) OVER (PARTITION BY month) AS BIGINT) AS month_total,
  CASE WHEN SUM(amount) OVER (PARTITION BY month) <> 0 THEN amount / SUM(amount) OVER (PARTITION BY month) END AS share
FROM a
