-- Rows of earlier batches before the cutoff, plus delivered rows on or after it (or undated).
SELECT * FROM customer_sales
WHERE (source_folder < 202501 AND NOT (sales_accounting_period >= DATE '2025-01-01' OR sales_accounting_period IS NULL))
   OR (source_folder >= 202501 AND (sales_accounting_period >= DATE '2025-01-01' OR sales_accounting_period IS NULL))
