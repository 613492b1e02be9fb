-- Branch stock interest shared by each department's share of last month's own-batch stock.
WITH p AS (
  SELECT branch, year_month AS month, SUM(interest) AS pool FROM interest_rates WHERE category = '在庫' GROUP BY ALL
),
s AS (
  SELECT branch, department, CAST(year_month + INTERVAL 1 MONTH AS DATE) AS month, SUM(amount) AS stock
  FROM (SELECT DISTINCT * FROM stock_levels WHERE source_folder = year(year_month) * 100 + month(year_month))
  GROUP BY ALL
),
j AS (
  SELECT p.branch, p.month, s.department, p.pool, s.stock,
         SUM(s.stock) OVER (PARTITION BY p.branch, p.month) AS total
  FROM p JOIN s ON s.branch = p.branch AND s.month = p.month
)
SELECT branch, month, department,
  CASE WHEN total <> 0 THEN CAST(stock AS DOUBLE) / total END AS share,
  pool * (CASE WHEN total <> 0 THEN CAST(stock AS DOUBLE) / total END) AS allocated
FROM j
