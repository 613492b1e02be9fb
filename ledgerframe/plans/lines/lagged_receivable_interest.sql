-- Office receivables of last month (own batch) times this month's receivables rate.
WITH b AS (
  SELECT sales_month + INTERVAL 1 MONTH AS month, branch_code,
    CASE (branch_code // 10) % 10 WHEN 1 THEN '東部' WHEN 2 THEN '西部' WHEN 3 THEN '南部' END AS branch,
    current_month_accounts_receivable AS receivable
  FROM billing_balances WHERE source_folder = year(sales_month) * 100 + month(sales_month)
),
r AS (
  SELECT year_month AS month, branch, interest_rate FROM interest_rates WHERE category = '売掛金' AND breakdown = '営業'
),
p AS (
  SELECT DISTINCT CAST(b.month AS DATE) AS month, b.branch_code, b.receivable, r.interest_rate
  FROM b JOIN r ON r.month = b.month AND r.branch = b.branch
)
SELECT month, branch_code, receivable, interest_rate, CAST(receivable * interest_rate AS DECIMAL(38, 9)) AS charge FROM p
