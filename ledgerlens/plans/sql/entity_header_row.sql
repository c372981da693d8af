-- The 'Entity' header row of every revenue-by-entity sheet.
WITH sheets AS (SELECT DISTINCT source_file, sheet FROM revenue_sheet_rows),
hit AS (
  SELECT source_file, sheet, min(row_idx) AS h FROM revenue_sheet_rows
  WHERE lower(trim(cells[2])) = 'entity' GROUP BY ALL
)
SELECT s.source_file, s.sheet, h.h AS header_row, h.h IS NOT NULL AS found,
       h.h + 1 AS label_row, h.h + 2 AS first_data_row
FROM sheets s LEFT JOIN hit h USING (source_file, sheet)
