-- The first ten duplicated project snapshot keys with counts and the rows over all duplicated keys.
WITH d AS (
  SELECT property_number, source_folder, COUNT(*) AS count FROM projects GROUP BY ALL HAVING COUNT(*) > 1
)
SELECT property_number, source_folder, count, (SELECT CAST(COALESCE(SUM(count), 0) AS BIGINT) FROM d) AS rows_involved
FROM d ORDER BY property_number NULLS FIRST, source_folder NULLS FIRST LIMIT 10
