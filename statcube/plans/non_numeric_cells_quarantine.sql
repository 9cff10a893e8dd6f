-- Reference SQL (DuckDB dialect) over the landed tables: data cells whose text is not a number.
WITH c AS (SELECT path, row, col, max(cell) AS cell FROM workbook_cells WHERE sheet = 'Data1' GROUP BY ALL),
h AS (SELECT path, col, cell AS header FROM c WHERE row = 1 AND col >= 2)
SELECT d.path, d.row, d.col, d.cell, h.header
FROM c d LEFT JOIN h USING (path, col)
WHERE d.row >= 11 AND d.col >= 2 AND d.cell IS NOT NULL AND regexp_replace(d.cell, '^\s+|\s+$', '', 'g') <> ''
  AND NOT regexp_matches(regexp_replace(d.cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
