-- Amount texts of revenue-by-entity sheets read the lenient way.
WITH t AS (
  SELECT DISTINCT u.c AS text
  FROM (SELECT unnest(cells[4:]) AS c FROM revenue_sheet_rows) u
  WHERE u.c IS NOT NULL
),
s AS (SELECT text, replace(replace(text, ',', ''), ' ', '') AS s FROM t)
SELECT text,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN s::DOUBLE ELSE 0 END AS value
FROM s
