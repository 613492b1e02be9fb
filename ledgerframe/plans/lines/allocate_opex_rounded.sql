-- South department opex in thousands, each line rounded, plus a rounded pool share, scaled back.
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
l AS (
  SELECT month, department, column_name, amount FROM (
    (SELECT month, code, south_common, glass_section, welding_section, materials_section, south_construction FROM m)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (south_common, glass_section, welding_section, materials_section, south_construction))
  ) x, (VALUES ('硝子課', 'glass_section'), ('溶接課', 'welding_section'), ('建材課', 'materials_section'),
              ('工事課', 'south_construction'), (NULL, 'south_common')) c(department, col)
  WHERE c.col = x.column_name AND code IN ('8331', '8333', '8334', '8335', '8336', '8337', '8338', '8339', '8340', '8341', '8342', '8343', '8344', '8345', '8346', '8347', '8348', '8349', '8350', '8351', '8352', '8353', '8354', '8355', '8356', '8357', '8358', '8359', '8360', '8361', '8362', '8363', '8364')
),
k AS (
  SELECT month, column_name, SUM(sign(amount) * ((2 * abs(amount) + 1000) // 2000)) AS amount_k FROM l GROUP BY ALL
),
months AS (SELECT DISTINCT month FROM m),
g AS (
  SELECT months.month, c.department, c.col
  FROM months, (VALUES ('硝子課', 'glass_section'), ('溶接課', 'welding_section'), ('建材課', 'materials_section'),
                      ('工事課', 'south_construction')) c(department, col)
)
SELECT g.month, g.department,
  CAST(COALESCE(d.amount_k, 0) AS BIGINT) AS direct_k, CAST(COALESCE(p.amount_k, 0) AS BIGINT) AS pool_k,
  CAST(round(COALESCE(d.amount_k, 0) + COALESCE(p.amount_k, 0) * COALESCE(r.ratio, 0)) * 1000 AS BIGINT) AS opex
FROM g
LEFT JOIN k d ON d.month = g.month AND d.column_name = g.col
LEFT JOIN k p ON p.month = g.month AND p.column_name = 'south_common'
LEFT JOIN r ON r.month = g.month AND r.department = g.department
