-- Reference SQL (DuckDB dialect) over the landed tables: quarter label and end of each data
-- row of each landed workbook.
WITH c AS (SELECT path, row, max(cell) AS cell FROM workbook_cells
           WHERE sheet = 'Data1' AND col = 1 AND row >= 11 GROUP BY ALL),
s AS (SELECT path, row, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS INTEGER) END AS serial FROM c)
SELECT path, row, serial, DATE '1899-12-30' + serial AS date, CAST(year((DATE '1899-12-30' + serial)) AS VARCHAR) || 'Q' || CAST(quarter((DATE '1899-12-30' + serial)) AS VARCHAR) AS quarter,
       last_day(make_date(year((DATE '1899-12-30' + serial)), quarter((DATE '1899-12-30' + serial)) * 3, 1)) AS quarter_end
FROM s
