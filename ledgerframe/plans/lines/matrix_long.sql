-- Own-month matrix rows unpivoted to month, account, department column and amount, NULLs kept.
WITH m AS (
  SELECT * EXCLUDE (code), sales_accounting_period AS month,
         regexp_replace(code, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS code
  FROM (SELECT DISTINCT * FROM dept_matrix
        WHERE source_folder = year(sales_accounting_period) * 100 + month(sales_accounting_period))
)
SELECT month, code, subject_name, department, amount
FROM (SELECT month, code, subject_name, head_office, sales_section_1, sales_section_2, renovation_section, operations_section, resin_section, construction_section, glass_section, welding_section, materials_section, south_construction, south_common, east_department, west_department, south_department, others FROM m)
      UNPIVOT INCLUDE NULLS (amount FOR department IN (head_office, sales_section_1, sales_section_2, renovation_section, operations_section, resin_section, construction_section, glass_section, welding_section, materials_section, south_construction, south_common, east_department, west_department, south_department, others))
