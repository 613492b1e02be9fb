-- Backlog per delivery and contract month over "progress", the typed rows of the accepted workbooks.
SELECT source_folder, CAST(date_trunc('month', contract_date) AS DATE) AS contract_month,
       COUNT(DISTINCT sheet_path) AS files, COUNT(DISTINCT NULLIF(property_number, '')) AS projects,
       CAST(SUM(contract_amount) AS BIGINT) AS contract_amount,
       CAST(round(SUM(CAST(contract_amount AS DECIMAL(18,0)) * (1 - CAST(COALESCE(completion_rate, 0) AS DECIMAL(18,9)))), 0) AS BIGINT) AS remaining_amount
FROM progress GROUP BY ALL
