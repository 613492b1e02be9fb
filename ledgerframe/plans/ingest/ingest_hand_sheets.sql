-- Typed rows of the three inventory and advances sheets, columns found by header name.
WITH f AS (
  SELECT sheet_path, coalesce(first(cells) FILTER (WHERE row_no = 1), []) AS header
  FROM sheet_rows WHERE starts_with(sheet_path, 'sheets/inventory_advance') GROUP BY 1
),
s AS (SELECT sheet_path,
    list_position(header, '計上月') AS p0,
    list_position(header, '支店') AS p1,
    list_position(header, '営業所') AS p2,
    list_position(header, '区分') AS p3,
    list_position(header, '受注残') AS p4,
    list_position(header, '在庫損益') AS p5,
    list_position(header, '前受金') AS p6,
    list_position(header, '入力状況') AS p7,
    list_position(header, '作成日時') AS p8,
    list_position(header, '更新日時') AS p9
  FROM f),
c AS (SELECT r.sheet_path, r.row_no,
    CASE WHEN s.p0 IS NOT NULL THEN coalesce(r.cells[s.p0], '') END AS c0,
    CASE WHEN s.p1 IS NOT NULL THEN coalesce(r.cells[s.p1], '') END AS c1,
    CASE WHEN s.p2 IS NOT NULL THEN coalesce(r.cells[s.p2], '') END AS c2,
    CASE WHEN s.p3 IS NOT NULL THEN coalesce(r.cells[s.p3], '') END AS c3,
    CASE WHEN s.p4 IS NOT NULL THEN coalesce(r.cells[s.p4], '') END AS c4,
    CASE WHEN s.p5 IS NOT NULL THEN coalesce(r.cells[s.p5], '') END AS c5,
    CASE WHEN s.p6 IS NOT NULL THEN coalesce(r.cells[s.p6], '') END AS c6,
    CASE WHEN s.p7 IS NOT NULL THEN coalesce(r.cells[s.p7], '') END AS c7,
    CASE WHEN s.p8 IS NOT NULL THEN coalesce(r.cells[s.p8], '') END AS c8,
    CASE WHEN s.p9 IS NOT NULL THEN coalesce(r.cells[s.p9], '') END AS c9
  FROM sheet_rows r JOIN s ON s.sheet_path = r.sheet_path WHERE r.row_no > 1)
SELECT sheet_path AS source_sheet, row_no, CASE WHEN regexp_full_match(c0, '[0-9]{4}/[0-9]{1,2}') THEN CAST(try_strptime(c0 || '/1', '%Y/%m/%d') AS DATE) END AS month, c1 AS branch, c2 AS office, c3 AS category,
  CASE WHEN c4 IS NOT NULL THEN COALESCE(CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', '') AS DECIMAL(38, 18)) END) AS BIGINT), 0) END AS order_backlog,
  CASE WHEN c5 IS NOT NULL THEN COALESCE(CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(c5, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(c5, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', '') AS DECIMAL(38, 18)) END) AS BIGINT), 0) END AS inventory_gain,
  CASE WHEN c6 IS NOT NULL THEN COALESCE(CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(c6, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(c6, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', '') AS DECIMAL(38, 18)) END) AS BIGINT), 0) END AS advances,
  c7 AS input_status, CASE WHEN regexp_full_match(c8, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(c8, '%Y/%m/%d %H:%M:%S') END AS created_at, CASE WHEN regexp_full_match(c9, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(c9, '%Y/%m/%d %H:%M:%S') END AS updated_at
FROM c
