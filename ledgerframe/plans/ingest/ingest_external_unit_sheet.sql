-- Typed rows of the external unit's sales sheet.
WITH f AS (
  SELECT sheet_path, coalesce(first(cells) FILTER (WHERE row_no = 1), []) AS header
  FROM sheet_rows WHERE sheet_path = 'sheets/external_unit_sales' GROUP BY 1
),
s AS (SELECT sheet_path,
    list_position(header, '計上月') AS p0,
    list_position(header, '支店') AS p1,
    list_position(header, '営業所') AS p2,
    list_position(header, '売上高') AS p3,
    list_position(header, '粗利') AS p4,
    list_position(header, '入力状況') AS p5
  FROM f),
c AS (SELECT r.sheet_path, r.row_no,
    CASE WHEN s.p0 IS NOT NULL THEN coalesce(r.cells[s.p0], '') END AS c0,
    CASE WHEN s.p1 IS NOT NULL THEN coalesce(r.cells[s.p1], '') END AS c1,
    CASE WHEN s.p2 IS NOT NULL THEN coalesce(r.cells[s.p2], '') END AS c2,
    CASE WHEN s.p3 IS NOT NULL THEN coalesce(r.cells[s.p3], '') END AS c3,
    CASE WHEN s.p4 IS NOT NULL THEN coalesce(r.cells[s.p4], '') END AS c4,
    CASE WHEN s.p5 IS NOT NULL THEN coalesce(r.cells[s.p5], '') END AS c5
  FROM sheet_rows r JOIN s ON s.sheet_path = r.sheet_path WHERE r.row_no > 1)
SELECT row_no, CASE WHEN regexp_full_match(c0, '[0-9]{4}/[0-9]{1,2}') THEN CAST(try_strptime(c0 || '/1', '%Y/%m/%d') AS DATE) END AS month, c1 AS branch, c2 AS office,
  CASE WHEN c3 IS NOT NULL THEN COALESCE(CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(c3, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(c3, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', '') AS DECIMAL(38, 18)) END) AS BIGINT), 0) END AS sales,
  CASE WHEN c4 IS NOT NULL THEN COALESCE(CAST(trunc(CASE WHEN regexp_full_match(replace(regexp_replace(c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(c4, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g'), ',', '') AS DECIMAL(38, 18)) END) AS BIGINT), 0) END AS gross_profit, c5 AS input_status
FROM c
