-- Sales per corporate customer group (customers linked by parent codes, through any number of others) and fiscal year.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM customer_sales WHERE customer_code IS NOT NULL),
links AS (
  SELECT customer_code AS a, customer_consolidated_code AS b FROM d WHERE customer_consolidated_code IS NOT NULL
  UNION SELECT customer_consolidated_code, customer_code FROM d WHERE customer_consolidated_code IS NOT NULL
  UNION SELECT customer_code, customer_code FROM d
),
reach AS (
  SELECT a AS code, a AS seen FROM links
  UNION SELECT reach.code, links.b FROM reach JOIN links ON links.a = reach.seen
),
groups AS (SELECT code, MIN(seen) AS group_code, COUNT(*) AS members FROM reach GROUP BY code)
SELECT group_code, CAST(year(sales_accounting_period - INTERVAL 8 MONTH) AS INT) AS fiscal_year, members,
  CAST(SUM(sales_actual) AS BIGINT) AS sales, CAST(SUM(gross_profit_actual) AS BIGINT) AS gross_profit
FROM d JOIN groups ON d.customer_code = groups.code
GROUP BY ALL
