-- Pools of the west and south common columns times the own-month ratios of their departments.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
),
pools AS (
  SELECT month, '西部' AS branch, 'opex' AS line, '営業経費' AS category,
         SUM(CASE WHEN code = '8331' OR code BETWEEN '8333' AND '8364' THEN west_department END) AS pool FROM m GROUP BY month
  UNION ALL SELECT month, '西部', 'rebate', '営業外収益', MAX(CASE WHEN code = '8730' THEN west_department WHEN code = '8870' THEN 0 END) FROM m GROUP BY month
  UNION ALL SELECT month, '西部', 'other_income', '営業外収益', MAX(CASE WHEN code = '8870' THEN west_department WHEN code = '8730' THEN 0 END) FROM m GROUP BY month
  UNION ALL SELECT month, '西部', 'loss', '雑損失', SUM(CASE WHEN code = '8880' THEN west_department END) FROM m GROUP BY month
  UNION ALL SELECT month, '南部', 'loss', '雑損失', SUM(CASE WHEN code = '8880' THEN south_common END) FROM m GROUP BY month
),
departments(branch, department) AS (
  VALUES ('西部', '建材課'), ('西部', '樹脂課'), ('西部', '工事課'),
         ('南部', '硝子課'), ('南部', '溶接課'), ('南部', '建材課'), ('南部', '工事課')
),
ratios AS (
  SELECT year_month AS month, branch, department, category, SUM(ratio) AS ratio
  FROM (SELECT DISTINCT * FROM alloc_ratios WHERE source_folder = year(year_month) * 100 + month(year_month)) GROUP BY ALL
)
SELECT month, branch, department, line, CAST(COALESCE(pool, 0) AS BIGINT) AS pool,
       COALESCE(ratio, 0) AS ratio, COALESCE(pool, 0) * COALESCE(ratio, 0) AS allocated
FROM pools JOIN departments USING (branch) LEFT JOIN ratios USING (month, branch, department, category)
