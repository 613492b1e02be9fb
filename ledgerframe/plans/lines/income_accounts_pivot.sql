-- Rebate (8730) and other income (8870) per month and column by conditional MAX with a 0 default.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
),
l AS (
  SELECT month, code, department, amount
  FROM (SELECT month, code, head_office, sales_section_1, sales_section_2, renovation_section, operations_section, resin_section, construction_section, glass_section, welding_section, materials_section, south_construction, south_common, east_department, west_department, south_department, others FROM m WHERE code IN ('8730', '8870'))
      UNPIVOT INCLUDE NULLS (amount FOR department IN (head_office, sales_section_1, sales_section_2, renovation_section, operations_section, resin_section, construction_section, glass_section, welding_section, materials_section, south_construction, south_common, east_department, west_department, south_department, others))
)
SELECT month, department,
  MAX(CASE WHEN code = '8730' THEN amount ELSE 0 END) AS rebate,
  MAX(CASE WHEN code = '8870' THEN amount ELSE 0 END) AS other_income
FROM l GROUP BY ALL
