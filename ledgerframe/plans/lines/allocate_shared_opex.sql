-- The south common department's opex shared among four departments by stated ratios.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
),
r AS (
  SELECT year_month AS month, department, COALESCE(SUM(ratio), 0) AS ratio
  FROM (SELECT DISTINCT * FROM alloc_ratios
        WHERE source_folder = year(year_month) * 100 + month(year_month)
          AND branch = '南部' AND category = '営業経費')
  GROUP BY ALL
),
p AS (SELECT month, CAST(COALESCE(SUM(CASE WHEN code IN ('8331', '8333', '8334', '8335', '8336', '8337', '8338', '8339', '8340', '8341', '8342', '8343', '8344', '8345', '8346', '8347', '8348', '8349', '8350', '8351', '8352', '8353', '8354', '8355', '8356', '8357', '8358', '8359', '8360', '8361', '8362', '8363', '8364') THEN south_common END), 0) AS BIGINT) AS pool FROM m GROUP BY month),
g AS (SELECT p.*, d.department FROM p, (VALUES ('硝子課'), ('溶接課'), ('建材課'), ('工事課')) d(department))
SELECT g.month, g.department, g.pool, COALESCE(r.ratio, 0) AS ratio, g.pool * COALESCE(r.ratio, 0) AS allocated
FROM g LEFT JOIN r ON r.month = g.month AND r.department = g.department
