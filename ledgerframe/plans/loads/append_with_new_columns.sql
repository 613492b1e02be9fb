-- Old ledger rows without the two added columns (NULL), then new rows with them; added columns last.
SELECT * EXCLUDE (tax_category_code, tax_rate), tax_category_code, tax_rate FROM (
  SELECT * REPLACE (NULL::BIGINT AS tax_category_code, NULL::DECIMAL(38, 9) AS tax_rate)
  FROM ledger_entries WHERE source_folder < 202301
  UNION ALL
  SELECT * FROM ledger_entries WHERE source_folder >= 202301
)
