-- Operating income and recurring profit per month and department column.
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
t AS (
  SELECT month, department,
    SUM(CASE WHEN code = '6100' THEN amount END) AS gross_profit,
    COALESCE(SUM(CASE WHEN code IN ('8331', '8333', '8334', '8335', '8336', '8337', '8338', '8339', '8340', '8341', '8342', '8343', '8344', '8345', '8346', '8347', '8348', '8349', '8350', '8351', '8352', '8353', '8354', '8355', '8356', '8357', '8358', '8359', '8360', '8361', '8362', '8363', '8364') THEN amount END), 0) AS opex,
    COALESCE(SUM(CASE WHEN code = '8366' THEN amount END), 0) AS head_office,
    COALESCE(SUM(CASE WHEN code = '8730' THEN amount END), 0) AS rebate,
    COALESCE(SUM(CASE WHEN code = '8870' THEN amount END), 0) AS other_income,
    COALESCE(SUM(CASE WHEN code = '9250' THEN amount END), 0) AS interest,
    COALESCE(SUM(CASE WHEN code = '8880' THEN amount END), 0) AS loss
  FROM l GROUP BY ALL
)
SELECT month, department, CAST(gross_profit AS BIGINT) AS gross_profit, CAST(opex AS BIGINT) AS opex,
  CAST(gross_profit - opex AS BIGINT) AS operating_income,
  CAST(rebate AS BIGINT) AS rebate, CAST(other_income AS BIGINT) AS other_income,
  CAST(interest AS BIGINT) AS interest, CAST(loss AS BIGINT) AS loss, CAST(head_office AS BIGINT) AS head_office,
  CAST(gross_profit - opex + rebate + other_income - interest - loss - head_office AS BIGINT) AS recurring_profit
FROM t
