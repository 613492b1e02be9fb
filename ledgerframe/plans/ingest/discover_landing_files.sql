-- Delivered workbook files per batch, routed to the table each feeds.
WITH p AS (
  SELECT DISTINCT sheet_path FROM sheet_rows WHERE regexp_full_match(sheet_path, 'landing/[0-9]{6}/[^/]+\.xlsx')
),
n AS (SELECT sheet_path, CAST(regexp_extract(sheet_path, '^landing/([0-9]{6})/', 1) AS INTEGER) AS source_folder,
             regexp_extract(sheet_path, '([^/]+)$', 1) AS file_name FROM p)
SELECT sheet_path, source_folder, file_name,
  CASE WHEN starts_with(file_name, 'progress') THEN 'construction_progress'
       ELSE regexp_replace(regexp_replace(lower(regexp_replace(file_name, '\.[^.]*$', '')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') END AS table_name
FROM n
