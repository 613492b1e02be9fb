-- Loss ledger per month and department.
WITH d AS (SELECT DISTINCT * FROM ledger_entries WHERE ledger_kind = 'loss')
SELECT CAST(date_trunc('month', accounting_month) AS DATE) AS month, own_department_code AS department_code,
  CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS loss, COUNT(*) AS lines
FROM d GROUP BY ALL
