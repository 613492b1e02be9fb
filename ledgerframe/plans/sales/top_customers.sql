-- Top twenty customers by fiscal-YTD gross profit per month and branch, plus their total (rank 99).
WITH d AS (SELECT DISTINCT * FROM customer_sales WHERE customer_code IS NOT NULL),
s AS (
  SELECT *, CASE (branch_code // 10) % 10 WHEN 1 THEN '東部' WHEN 2 THEN '西部' WHEN 3 THEN '南部' END AS branch
  FROM d
),
m AS (
  SELECT branch, customer_code, sales_accounting_period AS month,
    SUM(gross_profit_actual) AS gross_profit, SUM(sales_actual) AS sales, SUM(prev_year_sales_actual) AS prior_sales
  FROM s WHERE branch IS NOT NULL GROUP BY ALL
),
y AS (
  SELECT month, branch, customer_code,
    SUM(sales) OVER w AS ytd_sales, SUM(gross_profit) OVER w AS ytd_gross_profit, SUM(prior_sales) OVER w AS ytd_prior_sales
  FROM m WINDOW w AS (PARTITION BY branch, customer_code, year(month - INTERVAL 8 MONTH) ORDER BY month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
k AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY branch, month ORDER BY ytd_gross_profit DESC NULLS LAST, customer_code) AS rank
    FROM y) WHERE rank <= 20
),
a AS (
  SELECT month, branch, CAST(rank AS INT) AS rank, customer_code, ytd_sales, ytd_gross_profit, ytd_prior_sales FROM k
  UNION ALL
  SELECT month, branch, 99, NULL, SUM(ytd_sales), SUM(ytd_gross_profit), SUM(ytd_prior_sales) FROM k GROUP BY month, branch
)
SELECT month, branch, rank, customer_code,
  CAST(ytd_sales AS BIGINT) AS ytd_sales, CAST(ytd_gross_profit AS BIGINT) AS ytd_gross_profit,
  CAST(ytd_prior_sales AS BIGINT) AS ytd_prior_sales,
  CAST(CASE WHEN ytd_prior_sales > 0 THEN sign(ytd_sales) * ((2 * abs(100 * CAST(ytd_sales AS HUGEINT)) + ytd_prior_sales) // (2 * ytd_prior_sales)) END AS BIGINT) AS ratio_pct,
  CASE WHEN ytd_sales > 0 THEN CAST(sign(ytd_gross_profit) * ((2 * abs(1000 * CAST(ytd_gross_profit AS HUGEINT)) + ytd_sales) // (2 * ytd_sales)) AS DOUBLE) / 10 END AS margin_pct
FROM a
