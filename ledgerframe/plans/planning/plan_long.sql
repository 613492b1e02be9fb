-- Own-batch plan cells per period, branch, node and metric, in yen.
WITH d AS (
  SELECT DISTINCT period, branch, regexp_replace(item, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS item, unit_01, unit_02, unit_03, unit_04, unit_05, unit_06, unit_07, unit_08, unit_09, unit_10, unit_11, group_a, dept_1, dept_2, branch_total
  FROM plan_terms WHERE source_folder = year(period) * 100 + month(period)
),
m AS (
  SELECT *, CASE item WHEN '売上高' THEN 'sales' WHEN '売上総利益' THEN 'gross_profit' WHEN '営業経費' THEN 'opex'
                      WHEN '営業利益' THEN 'operating_income' WHEN '経常利益' THEN 'recurring_profit' END AS metric
  FROM d
),
l AS (
  SELECT * FROM (SELECT period, branch, metric, unit_01, unit_02, unit_03, unit_04, unit_05, unit_06, unit_07, unit_08, unit_09, unit_10, unit_11, group_a, dept_1, dept_2, branch_total FROM m WHERE metric IS NOT NULL)
  UNPIVOT INCLUDE NULLS (cell FOR node IN (unit_01, unit_02, unit_03, unit_04, unit_05, unit_06, unit_07, unit_08, unit_09, unit_10, unit_11, group_a, dept_1, dept_2, branch_total))
)
SELECT period, branch, node, metric, CAST(SUM(cell * 1000) AS DECIMAL(38, 9)) AS value FROM l GROUP BY ALL
