-- Every non-blank own-batch plan cell with a unit-suffixed label and a headline flag.
WITH d AS (
  SELECT DISTINCT * FROM plan_terms WHERE source_folder = year(period) * 100 + month(period)
),
t AS (
  SELECT period, branch, regexp_replace(item, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS item, unit_01, unit_02, unit_03, unit_04, unit_05, unit_06, unit_07, unit_08, unit_09, unit_10, unit_11, group_a, dept_1, dept_2, branch_total FROM d
)
SELECT period, branch, node,
  item || CASE WHEN item = '売上総利益率' THEN '(%)' ELSE '(千円)' END AS item_label,
  value, node = 'branch_total' AS headline
FROM t UNPIVOT (value FOR node IN (unit_01, unit_02, unit_03, unit_04, unit_05, unit_06, unit_07, unit_08, unit_09, unit_10, unit_11, group_a, dept_1, dept_2, branch_total))
