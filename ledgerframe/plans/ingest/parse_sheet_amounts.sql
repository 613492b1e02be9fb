-- Contract-amount cells of accepted progress rows in whole yen (half to even).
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
),
acc AS (
  SELECT sheet_path,
    list_position(h, '物件番号') AS p0, list_position(h, '得意先名') AS p1, list_position(h, '契約日') AS p2,
    list_position(h, '契約金額') AS p3, list_position(h, '完成率') AS p4, list_position(h, '備考') AS p5
  FROM chk WHERE severity <> 'error'
),
c AS (
  SELECT r.sheet_path, r.row_no,
    coalesce(r.cells[a.p0], '') AS c0, coalesce(r.cells[a.p1], '') AS c1, coalesce(r.cells[a.p2], '') AS c2,
    coalesce(r.cells[a.p3], '') AS c3, coalesce(r.cells[a.p4], '') AS c4, coalesce(r.cells[a.p5], '') AS c5
  FROM sheet_rows r JOIN acc a ON a.sheet_path = r.sheet_path WHERE r.row_no > 1
),
a_t AS (
  SELECT *, regexp_replace(regexp_replace(c3, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), '[,%]', '', 'g') AS s FROM c
),
a_i AS (
  SELECT *, regexp_full_match(s, '\(.*\)') AS br,
    CASE WHEN regexp_full_match(s, '\(.*\)') THEN regexp_extract(s, '^\((.*)\)$', 1) ELSE s END AS inner_text
  FROM a_t
),
a_p AS (
  SELECT *, CAST(round_even(CASE WHEN regexp_full_match(inner_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(inner_text AS DECIMAL(38, 18)) END, 0) AS BIGINT) AS a0
  FROM a_i
),
am AS (SELECT *, CASE WHEN br THEN -a0 ELSE a0 END AS amount FROM a_p)
SELECT sheet_path, row_no, c3 AS raw_text, amount FROM am
