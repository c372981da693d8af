-- Subsidiary of every workbook from cell A2 of its BS sheet, else PL sheet, else the file name.
WITH files AS (SELECT DISTINCT source_file FROM statement_sheet_rows),
a2 AS (
  SELECT DISTINCT source_file, sheet, cells[1] AS cell FROM statement_sheet_rows
  WHERE row_idx = 1 AND sheet IN ('BS Breakdown', 'PL Breakdown')
),
cand AS (
  SELECT source_file, CASE WHEN sheet = 'BS Breakdown' THEN 0 ELSE 1 END AS o,
         trim(string_split(cell, ':')[-1]) AS name
  FROM a2 WHERE cell LIKE '%:%' AND trim(string_split(cell, ':')[-1]) <> ''
),
best AS (SELECT source_file, arg_min(name, o) AS cell_name FROM cand GROUP BY ALL)
SELECT f.source_file,
       coalesce(b.cell_name, split_part(split_part(f.source_file, '.', 1), '_', 1)) AS subsidiary,
       CASE WHEN b.cell_name IS NOT NULL THEN 'cell' ELSE 'file' END AS name_source
FROM files f LEFT JOIN best b USING (source_file)
