-- Income ledger per month and department, split by the rebate keyword in the memo.
WITH d AS (SELECT DISTINCT * FROM ledger_entries WHERE ledger_kind = 'income')
SELECT CAST(date_trunc('month', accounting_month) AS DATE) AS month, own_department_code AS department_code,
  CAST(COALESCE(SUM(CASE WHEN contains(description_comment, 'リベート') OR contains(description_comment, 'ﾘﾍﾞｰﾄ') THEN amount END), 0) AS BIGINT) AS rebate,
  CAST(COALESCE(SUM(CASE WHEN description_comment IS NOT NULL AND NOT contains(description_comment, 'リベート')
                          AND NOT contains(description_comment, 'ﾘﾍﾞｰﾄ') THEN amount END), 0) AS BIGINT) AS other_income
FROM d GROUP BY ALL
