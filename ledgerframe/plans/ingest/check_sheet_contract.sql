-- Progress workbooks against their column contract.
WITH f AS (
  SELECT sheet_path,
    coalesce(first(cells) FILTER (WHERE row_no = 1), []) AS header,
    count(*) FILTER (WHERE row_no > 1) AS data_rows
  FROM sheet_rows WHERE starts_with(sheet_path, 'landing/') GROUP BY 1
),
n AS (
  SELECT sheet_path, data_rows,
    list_transform(header, lambda x: regexp_replace(replace(replace(x, chr(10), ''), chr(13), ''), '[(（].*$', '')) AS h
  FROM f
),
k AS (
  SELECT sheet_path, data_rows, h,
    list_filter(['物件番号', '得意先名', '契約日', '契約金額', '完成率', '備考'], lambda c: NOT list_contains(h, c)) AS missing_columns,
    list_filter(h, lambda c: NOT list_contains(['物件番号', '得意先名', '契約日', '契約金額', '完成率', '備考'], c)) AS extra_columns
  FROM n
),
chk AS (
  SELECT *, CASE WHEN len(missing_columns) > 0 OR data_rows = 0 THEN 'error'
                 WHEN len(extra_columns) > 0 THEN 'warning' ELSE 'ok' END AS severity
  FROM k
)
SELECT sheet_path, missing_columns, extra_columns, data_rows, severity FROM chk
