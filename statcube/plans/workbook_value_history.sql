-- Reference SQL (DuckDB dialect) over the landed tables: how each workbook series value
-- changes across successive downloads.
WITH ok AS (SELECT * FROM download_runs WHERE http_status = 200 AND path IS NOT NULL),
cells AS (SELECT path, row, col, max(cell) AS cell FROM workbook_cells
          WHERE sheet = 'Data1' AND path IN (SELECT path FROM ok) GROUP BY ALL),
h AS (SELECT path, col, regexp_replace(cell, '^[\s;]+|[\s;]+$', '', 'g') AS series FROM cells WHERE row = 1 AND col >= 2),
r AS (SELECT path, row, CAST(year((DATE '1899-12-30' + CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS VARCHAR) || 'Q' || CAST(quarter((DATE '1899-12-30' + CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS VARCHAR) AS quarter FROM cells WHERE col = 1 AND row >= 11),
v AS (SELECT path, row, col, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM cells
      WHERE row >= 11 AND col >= 2 AND regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')),
j AS (SELECT o.workbook, h.series, r.quarter, v.value, v.path, o.as_of, o.run_id
      FROM v JOIN h USING (path, col) JOIN r USING (path, row) JOIN ok o USING (path))
SELECT workbook, series, quarter, count(DISTINCT path) AS n_downloads, count(DISTINCT value) AS n_values,
       arg_min(value, (as_of, run_id, value)) AS first_value, arg_max(value, (as_of, run_id, value)) AS last_value
FROM j WHERE quarter IS NOT NULL AND series <> '' GROUP BY ALL
