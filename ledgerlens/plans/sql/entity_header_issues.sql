-- Revenue-by-entity sheets without an 'Entity' header.
WITH sheets AS (SELECT DISTINCT source_file, sheet FROM revenue_sheet_rows),
hit AS (SELECT DISTINCT source_file, sheet FROM revenue_sheet_rows WHERE lower(trim(cells[2])) = 'entity')
SELECT s.source_file, s.sheet, 'no_entity_header' AS issue
FROM sheets s LEFT JOIN hit h USING (source_file, sheet) WHERE h.source_file IS NULL
