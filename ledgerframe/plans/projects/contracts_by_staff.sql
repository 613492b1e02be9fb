-- Contracts per report month, office, staff member and contract month, in thousands.
WITH d AS (
  SELECT DISTINCT * FROM projects
  WHERE source_folder = year(property_period) * 100 + month(property_period) AND contract_date IS NOT NULL
),
g AS (
  SELECT property_period AS report_month, branch_code, staff_code,
    CAST(date_trunc('month', contract_date) AS DATE) AS contract_month,
    COUNT(DISTINCT property_number) AS projects,
    SUM(contract_amount) AS c, SUM(planned_gross_profit_amount) AS p
  FROM d GROUP BY ALL
)
SELECT report_month, branch_code, staff_code, contract_month, projects,
  CAST(sign(c) * ((2 * abs(c) + 1000) // 2000) AS BIGINT) AS contract_k,
  CAST(sign(p) * ((2 * abs(p) + 1000) // 2000) AS BIGINT) AS planned_profit_k,
  CASE WHEN c <> 0 THEN CAST(sign(p) * sign(c) * ((2 * abs(1000 * CAST(p AS HUGEINT)) + abs(c)) // (2 * abs(c))) AS DOUBLE) / 10 END AS margin_pct
FROM g
