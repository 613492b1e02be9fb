-- Staff plan, actual and prior-year sales with whole-percent ratios, monthly and YTD.
WITH d AS (SELECT DISTINCT * FROM staff_sales WHERE staff_code IS NOT NULL),
m AS (
  SELECT staff_code, sales_accounting_period AS month,
    SUM(sales_target) AS plan, SUM(sales_actual) AS actual,
    SUM(prev_year_sales_actual) AS prior, SUM(gross_profit_actual) AS gross_profit
  FROM d GROUP BY ALL
),
y AS (
  SELECT *, SUM(plan) OVER w AS ytd_plan, SUM(actual) OVER w AS ytd_actual,
    SUM(prior) OVER w AS ytd_prior, SUM(gross_profit) OVER w AS ytd_gross_profit
  FROM m WINDOW w AS (PARTITION BY staff_code, year(month - INTERVAL 8 MONTH) ORDER BY month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT staff_code, month, plan, actual, prior, gross_profit,
  CAST(CASE WHEN plan > 0 THEN sign(actual) * ((2 * abs(100 * CAST(actual AS HUGEINT)) + plan) // (2 * plan)) END AS BIGINT) AS plan_ratio_pct,
  CAST(CASE WHEN prior > 0 THEN sign(actual) * ((2 * abs(100 * CAST(actual AS HUGEINT)) + prior) // (2 * prior)) END AS BIGINT) AS prior_ratio_pct,
  actual - plan AS diff_to_plan,
  CAST(CASE WHEN actual > 0 THEN sign(gross_profit) * ((2 * abs(100 * CAST(gross_profit AS HUGEINT)) + actual) // (2 * actual)) END AS BIGINT) AS margin_pct,
  CAST(ytd_plan AS BIGINT) AS ytd_plan, CAST(ytd_actual AS BIGINT) AS ytd_actual,
  CAST(ytd_prior AS BIGINT) AS ytd_prior, CAST(ytd_gross_profit AS BIGINT) AS ytd_gross_profit,
  CAST(CASE WHEN ytd_plan > 0 THEN sign(ytd_actual) * ((2 * abs(100 * CAST(ytd_actual AS HUGEINT)) + ytd_plan) // (2 * ytd_plan)) END AS BIGINT) AS ytd_plan_ratio_pct,
  CAST(CASE WHEN ytd_prior > 0 THEN sign(ytd_actual) * ((2 * abs(100 * CAST(ytd_actual AS HUGEINT)) + ytd_prior) // (2 * ytd_prior)) END AS BIGINT) AS ytd_prior_ratio_pct,
  CAST(ytd_actual - ytd_plan AS BIGINT) AS ytd_diff_to_plan,
  CAST(CASE WHEN ytd_actual > 0 THEN sign(ytd_gross_profit) * ((2 * abs(100 * CAST(ytd_gross_profit AS HUGEINT)) + ytd_actual) // (2 * ytd_actual)) END AS BIGINT) AS ytd_margin_pct
FROM y
