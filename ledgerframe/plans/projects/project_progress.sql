-- Project rows of their own report month with amounts in thousands and days since the latest billing.
WITH d AS (
  SELECT DISTINCT * FROM projects WHERE source_folder = year(property_period) * 100 + month(property_period)
),
b AS (SELECT property_number, MAX(final_billing_sales_date) AS last_billing_date FROM project_billings GROUP BY 1)
SELECT d.property_period AS report_month, d.property_number, d.branch_code, d.staff_code,
  CAST(sign(contract_amount) * ((2 * abs(contract_amount) + 1000) // 2000) AS BIGINT) AS contract_k,
  CAST(sign(execution_budget) * ((2 * abs(execution_budget) + 1000) // 2000) AS BIGINT) AS budget_k,
  CAST(sign(purchase_actual) * ((2 * abs(purchase_actual) + 1000) // 2000) AS BIGINT) AS purchase_k,
  CASE WHEN execution_budget > 0 THEN
    CAST(sign(execution_budget - purchase_actual) * ((2 * abs(1000 * CAST(execution_budget - purchase_actual AS HUGEINT)) + execution_budget) // (2 * execution_budget)) AS DOUBLE) / 10
  END AS variance_pct,
  b.last_billing_date,
  CAST(date_diff('day', b.last_billing_date, CAST(date_trunc('month', d.property_period) + INTERVAL 1 MONTH AS DATE)) AS INT) AS days_since_billing
FROM d LEFT JOIN b ON b.property_number = d.property_number
