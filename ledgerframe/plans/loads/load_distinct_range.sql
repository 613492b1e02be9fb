-- Distinct staff-sales rows of the batches 202401 to 202412.
SELECT DISTINCT * FROM staff_sales WHERE source_folder BETWEEN 202401 AND 202412
