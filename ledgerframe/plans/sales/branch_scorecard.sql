-- Branch sales against plan and prior year, monthly and fiscal year to date.
WITH d AS (SELECT DISTINCT * FROM customer_sales),
s AS (
  SELECT *, CASE (branch_code // 10) % 10 WHEN 1 THEN '東部' WHEN 2 THEN '西部' WHEN 3 THEN '南部' END AS branch
  FROM d
),
m AS (
  SELECT branch, sales_accounting_period AS month, SUM(sales_target) AS plan, SUM(sales_actual) AS actual
  FROM s WHERE branch IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT a.*, b.actual AS prior_year,
         CAST(year(a.month - INTERVAL 8 MONTH) AS INT) AS fy
  FROM m a LEFT JOIN m b ON b.branch = a.branch AND b.month + INTERVAL 12 MONTH = a.month
),
y AS (
  SELECT *,
    SUM(plan) OVER w AS ytd_plan, SUM(actual) OVER w AS ytd_actual, SUM(prior_year) OVER w AS ytd_prior_year
  FROM p WINDOW w AS (PARTITION BY branch, fy ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT branch, month, plan, actual, prior_year,
  CASE WHEN plan <> 0 THEN actual / plan END AS ratio_to_plan,
  CASE WHEN prior_year <> 0 THEN actual / prior_year END AS ratio_to_prior,
  CAST(ytd_plan AS BIGINT) AS ytd_plan, CAST(ytd_actual AS BIGINT) AS ytd_actual,
  CAST(ytd_prior_year AS BIGINT) AS ytd_prior_year,
  CASE WHEN ytd_plan <> 0 THEN ytd_actual / ytd_plan END AS ytd_ratio_to_plan,
  CASE WHEN ytd_prior_year <> 0 THEN ytd_actual / ytd_prior_year END AS ytd_ratio_to_prior
FROM y WHERE actual IS NOT NULL
