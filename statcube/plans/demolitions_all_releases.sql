-- Reference SQL (DuckDB dialect) over the landed tables: the demolitions table of every
-- successful download, each with its own four-quarter sums.
WITH ok AS (SELECT * FROM download_runs WHERE workbook = 'demolitions' AND http_status = 200 AND path IS NOT NULL),
picked AS (SELECT path, as_of FROM ok),
cells AS (SELECT path, row, col, max(cell) AS cell FROM workbook_cells
          WHERE sheet = 'Data1' AND path IN (SELECT path FROM picked) GROUP BY ALL),
heads AS (SELECT path, col, string_split(cell, ';') AS parts FROM cells
          WHERE row = 1 AND col >= 2 AND cell IS NOT NULL AND regexp_replace(cell, '^[\s;]+|[\s;]+$', '', 'g') <> ''),
fields AS (SELECT * FROM (SELECT path, col,
  regexp_replace(CASE WHEN len(parts) >= 1 THEN parts[1] END, '^[\s;]+|[\s;]+$', '', 'g') AS measure,
  CASE WHEN regexp_replace(CASE WHEN len(parts) >= 2 THEN parts[2] END, '^[\s;]+|[\s;]+$', '', 'g') = 'Total (Type of Building)' THEN 'Total' ELSE regexp_replace(CASE WHEN len(parts) >= 2 THEN parts[2] END, '^[\s;]+|[\s;]+$', '', 'g') END AS building_type,
  regexp_replace(CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], ';') END, '^[\s;]+|[\s;]+$', '', 'g') AS region
  FROM heads) ),
rws AS (SELECT path, row, DATE '1899-12-30' + serial AS date FROM (
          SELECT path, row, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS INTEGER) END AS serial FROM cells WHERE col = 1 AND row >= 11) WHERE serial IS NOT NULL),
vals AS (SELECT path, row, col, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM cells WHERE row >= 11 AND col >= 2),
g AS (SELECT f.*, r.row, r.date, v.value, p.as_of FROM fields f JOIN rws r USING (path) JOIN picked p USING (path)
      LEFT JOIN vals v ON v.path = f.path AND v.row = r.row AND v.col = f.col)
SELECT
  g.path AS path,
  g.as_of AS as_of,
  g.region AS region,
  'States and Territories' AS region_type,
  'Total Work' AS building_work_type,
  'Total Sector' AS sector,
  g.building_type AS building_type,
  CAST(year(g.date) AS VARCHAR) || 'Q' || CAST(quarter(g.date) AS VARCHAR) AS quarter,
  g.value AS dwelling_units_demolished,
  CASE WHEN count(g.value) OVER w = 4 THEN sum(g.value) OVER w END AS year_end_dwelling_units_demolished,
  last_day(make_date(year(g.date), quarter(g.date) * 3, 1)) AS quarter_end
FROM g
WINDOW w AS (PARTITION BY g.path, g.building_type, g.region ORDER BY g.date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
