-- Typed rows of every progress workbook that meets its column contract.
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
dt AS (
  SELECT *, regexp_replace(c2, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS t FROM c
),
dr AS (
  SELECT *, t IN ('', '0000/00/00', '0000-00-00', '0000/0/0', '0000-0-0', '00/00/0000', '0', 'NaT') AS zero,
    regexp_replace(regexp_replace(t, '^0([0-9]{2})([/年-])', '20\1\2'), '^02([0-9]{2})([/年-])', '20\1\2') AS r
  FROM dt
),
dv AS (
  SELECT *, CASE WHEN regexp_full_match(r, '[0-9]+') THEN TRY_CAST(r AS HUGEINT) END AS v FROM dr
),
dp AS (
  SELECT *, CASE
    WHEN zero THEN NULL
    WHEN regexp_full_match(r, '[0-9]+') THEN CASE
      WHEN v > 0 AND v < 100000 THEN DATE '1899-12-30' + CAST(v AS INTEGER)
      WHEN v > 1000000000000000 AND v <= 9223372036854775807 THEN DATE '1970-01-01' + CAST(v // 86400000000000 AS INTEGER)
    END
    WHEN regexp_full_match(r, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2}日)?') THEN
      CAST(try_strptime(regexp_extract(r, '^([0-9]{4})年', 1) || '-' || regexp_extract(r, '年([0-9]{1,2})月', 1) || '-1', '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(r, '[0-9]{4}/[0-9]{1,2}') THEN CAST(try_strptime(r || '/1', '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(r, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(r, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(r, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(r, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(r, '%Y-%m-%d %H:%M:%S') AS DATE)
  END AS parsed_date FROM dv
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
SELECT TRY_CAST(regexp_extract(c.sheet_path, '^landing/([0-9]{6})/', 1) AS INTEGER) AS source_folder,
  c.sheet_path, c.row_no, c.c0 AS property_number, c.c1 AS customer_name, dp.parsed_date AS contract_date,
  am.amount AS contract_amount, CAST(CASE
    WHEN regexp_full_match(regexp_replace(c.c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)%')
      THEN TRY_CAST(regexp_replace(regexp_replace(c.c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), '%$', '') AS DECIMAL(38, 18)) / 100
    WHEN regexp_full_match(regexp_replace(c.c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      THEN TRY_CAST(regexp_replace(c.c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS DECIMAL(38, 18))
  END AS DECIMAL(38, 9)) AS completion_rate, c.c5 AS note
FROM c JOIN dp ON dp.sheet_path = c.sheet_path AND dp.row_no = c.row_no
JOIN am ON am.sheet_path = c.sheet_path AND am.row_no = c.row_no
