-- Operating expenses (8331, 8333-8364) per month and department column, with the prior year.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
),
l AS (
  SELECT month, code, department, amount
  FROM (SELECT month, code, head_office, sales_section_1, sales_section_2, renovation_section, operations_section, resin_section, construction_section, glass_section, welding_section, materials_section, south_construction, south_common, east_department, west_department, south_department, others FROM m)
      UNPIVOT INCLUDE NULLS (amount FOR department IN (head_office, sales_section_1, sales_section_2, renovation_section, operations_section, resin_section, construction_section, glass_section, welding_section, materials_section, south_construction, south_common, east_department, west_department, south_department, others))
),
o AS (
  SELECT month, department, CAST(COALESCE(SUM(CASE WHEN code IN ('8331', '8333', '8334', '8335', '8336', '8337', '8338', '8339', '8340', '8341', '8342', '8343', '8344', '8345', '8346', '8347', '8348', '8349', '8350', '8351', '8352', '8353', '8354', '8355', '8356', '8357', '8358', '8359', '8360', '8361', '8362', '8363', '8364') THEN amount END), 0) AS BIGINT) AS opex
  FROM l GROUP BY ALL
)
SELECT a.month, a.department, a.opex, p.opex AS prior_year_opex
FROM o a LEFT JOIN o p ON p.department = a.department AND p.month + INTERVAL 12 MONTH = a.month
