-- Product-division sales, ratios and margins in whole percent, monthly and YTD, with a total row 999.
-- Percentages round half away from zero in exact integer arithmetic.
WITH d AS (SELECT DISTINCT * FROM staff_sales),
g AS (
  SELECT sales_accounting_period AS month, division_code, 0 AS t,
    SUM(sales_actual) AS sales, SUM(gross_profit_actual) AS gross_profit,
    SUM(prev_year_sales_actual) AS prior_sales, SUM(prev_year_gross_profit_actual) AS prior_gross_profit
  FROM d GROUP BY ALL
  UNION ALL
  SELECT sales_accounting_period, 999, 1,
    SUM(sales_actual), SUM(gross_profit_actual), SUM(prev_year_sales_actual), SUM(prev_year_gross_profit_actual)
  FROM d GROUP BY sales_accounting_period
),
y AS (
  SELECT *,
    SUM(sales) OVER w AS ytd_sales, SUM(gross_profit) OVER w AS ytd_gross_profit,
    SUM(prior_sales) OVER w AS ytd_prior_sales, SUM(prior_gross_profit) OVER w AS ytd_prior_gross_profit
  FROM g WINDOW w AS (PARTITION BY t, division_code, year(month - INTERVAL 8 MONTH) ORDER BY month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT *,
    CASE WHEN prior_sales > 0 THEN sign(sales) * ((2 * abs(100 * CAST(sales AS HUGEINT)) + prior_sales) // (2 * prior_sales)) END AS ratio_pct,
    CASE WHEN sales > 0 THEN sign(gross_profit) * ((2 * abs(100 * CAST(gross_profit AS HUGEINT)) + sales) // (2 * sales)) END AS margin_pct,
    CASE WHEN prior_sales > 0 THEN sign(prior_gross_profit) * ((2 * abs(100 * CAST(prior_gross_profit AS HUGEINT)) + prior_sales) // (2 * prior_sales)) END AS prior_margin_pct,
    CASE WHEN ytd_prior_sales > 0 THEN sign(ytd_sales) * ((2 * abs(100 * CAST(ytd_sales AS HUGEINT)) + ytd_prior_sales) // (2 * ytd_prior_sales)) END AS ytd_ratio_pct,
    CASE WHEN ytd_sales > 0 THEN sign(ytd_gross_profit) * ((2 * abs(100 * CAST(ytd_gross_profit AS HUGEINT)) + ytd_sales) // (2 * ytd_sales)) END AS ytd_margin_pct,
    CASE WHEN ytd_prior_sales > 0 THEN sign(ytd_prior_gross_profit) * ((2 * abs(100 * CAST(ytd_prior_gross_profit AS HUGEINT)) + ytd_prior_sales) // (2 * ytd_prior_sales)) END AS ytd_prior_margin_pct
  FROM y
)
SELECT month, division_code, sales, gross_profit, prior_sales,
  CAST(ratio_pct AS BIGINT) AS ratio_pct, CAST(margin_pct AS BIGINT) AS margin_pct,
  CAST(margin_pct - prior_margin_pct AS BIGINT) AS margin_gap,
  CAST(ytd_sales AS BIGINT) AS ytd_sales, CAST(ytd_gross_profit AS BIGINT) AS ytd_gross_profit,
  CAST(ytd_prior_sales AS BIGINT) AS ytd_prior_sales,
  CAST(ytd_ratio_pct AS BIGINT) AS ytd_ratio_pct, CAST(ytd_margin_pct AS BIGINT) AS ytd_margin_pct,
  CAST(ytd_margin_pct - ytd_prior_margin_pct AS BIGINT) AS ytd_margin_gap
FROM r
