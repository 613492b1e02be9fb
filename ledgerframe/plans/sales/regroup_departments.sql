-- Department dimension with its group name.
SELECT DISTINCT department_code, department_name,
  CASE WHEN department_code IN (101, 102, 201, 303) THEN '建材グループ'
       WHEN department_code IN (104, 203, 304) THEN '工事グループ' END AS group_name
FROM customer_sales WHERE department_code IS NOT NULL
