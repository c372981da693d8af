-- Header row of every statement sheet and the position of its descriptor column.
WITH rows AS (SELECT DISTINCT source_file, sheet, row_idx, cells FROM statement_sheet_rows),
sheets AS (SELECT DISTINCT source_file, sheet FROM rows),
hit AS (
  SELECT source_file, sheet, min(row_idx) AS h FROM rows
  WHERE row_idx < 40
    AND len(list_filter(cells, lambda c: lower(trim(c)) LIKE '%financial row%')) > 0
  GROUP BY ALL
),
m AS (
  SELECT s.source_file, s.sheet, coalesce(h.h, 0) AS header_row, h.h IS NOT NULL AS found
  FROM sheets s LEFT JOIN hit h USING (source_file, sheet)
)
SELECT m.source_file, m.sheet, m.header_row, m.found,
       greatest(coalesce(list_position(list_transform(r.cells, lambda x: lower(trim(x))), 'financial row'), 0) - 1, 0)::INTEGER AS desc_pos
FROM m LEFT JOIN rows r ON r.source_file = m.source_file AND r.sheet = m.sheet AND r.row_idx = m.header_row
