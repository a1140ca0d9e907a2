-- Id-label records of every worksheet data row (row 1 title, row 2 header).
SELECT regexp_extract(r.workbook, '([^/]+)/[^/]+$', 1) AS workbook,
       r.sheet,
       CAST(trim(r.cells[1]) AS BIGINT) AS id,
       CASE WHEN trim(r.cells[2]) = '' THEN NULL ELSE r.cells[2] END AS label,
       h.label_column
FROM (SELECT DISTINCT ON (workbook, sheet, row_no) * FROM master_sheets) r
LEFT JOIN (SELECT DISTINCT workbook, sheet, cells[2] AS label_column FROM master_sheets WHERE row_no = 2) h
  USING (workbook, sheet)
WHERE r.row_no > 2 AND len(list_filter(r.cells, lambda c: c IS NOT NULL)) > 0
