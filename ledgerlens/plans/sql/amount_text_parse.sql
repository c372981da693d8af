-- Amount texts of statement sheets read as the statement cleaner reads them.
WITH t AS (
  SELECT DISTINCT u.c AS text
  FROM (SELECT unnest(cells[2:]) AS c FROM statement_sheet_rows) u
  WHERE u.c IS NOT NULL
),
a AS (SELECT text, regexp_replace(text, '[\x{00A0},]', '', 'g') AS s FROM t),
b AS (SELECT text, regexp_replace(s, '\((.*)\)', '-\1') AS s FROM a),
c AS (SELECT text, regexp_replace(s, '[^0-9.\-]', '', 'g') AS s FROM b)
SELECT text,
       CASE WHEN regexp_full_match(s, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN s::DOUBLE ELSE 0 END AS value
FROM c
