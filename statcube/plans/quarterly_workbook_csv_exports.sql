-- Reference SQL (DuckDB dialect) over the landed tables: every data line of the three
-- quarterly workbook CSV folders as written.
SELECT 'demolitions' AS workbook, CASE WHEN region IS NULL THEN '' WHEN region = '' OR regexp_matches(region, '[",\n\r]') THEN '"' || replace(region, '"', '""') || '"' ELSE region END || ',' || CASE WHEN region_type IS NULL THEN '' WHEN region_type = '' OR regexp_matches(region_type, '[",\n\r]') THEN '"' || replace(region_type, '"', '""') || '"' ELSE region_type END || ',' || CASE WHEN building_work_type IS NULL THEN '' WHEN building_work_type = '' OR regexp_matches(building_work_type, '[",\n\r]') THEN '"' || replace(building_work_type, '"', '""') || '"' ELSE building_work_type END || ',' || CASE WHEN sector IS NULL THEN '' WHEN sector = '' OR regexp_matches(sector, '[",\n\r]') THEN '"' || replace(sector, '"', '""') || '"' ELSE sector END || ',' || CASE WHEN building_type IS NULL THEN '' WHEN building_type = '' OR regexp_matches(building_type, '[",\n\r]') THEN '"' || replace(building_type, '"', '""') || '"' ELSE building_type END || ',' || CASE WHEN quarter IS NULL THEN '' WHEN quarter = '' OR regexp_matches(quarter, '[",\n\r]') THEN '"' || replace(quarter, '"', '""') || '"' ELSE quarter END || ',' || coalesce(CAST(dwelling_units_demolished AS VARCHAR), '') || ',' || coalesce(CAST(year_end_dwelling_units_demolished AS VARCHAR), '') || ',' || coalesce(strftime(quarter_end, '%Y-%m-%d'), '') AS row_text FROM (
WITH ok AS (SELECT * FROM download_runs WHERE workbook = 'demolitions' AND http_status = 200 AND path IS NOT NULL),
picked AS (SELECT path, as_of FROM ok ORDER BY as_of DESC, run_id DESC LIMIT 1),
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
)
UNION ALL
SELECT 'dwellings_not_commenced' AS workbook, CASE WHEN state IS NULL THEN '' WHEN state = '' OR regexp_matches(state, '[",\n\r]') THEN '"' || replace(state, '"', '""') || '"' ELSE state END || ',' || CASE WHEN region_type IS NULL THEN '' WHEN region_type = '' OR regexp_matches(region_type, '[",\n\r]') THEN '"' || replace(region_type, '"', '""') || '"' ELSE region_type END || ',' || CASE WHEN building_work_type IS NULL THEN '' WHEN building_work_type = '' OR regexp_matches(building_work_type, '[",\n\r]') THEN '"' || replace(building_work_type, '"', '""') || '"' ELSE building_work_type END || ',' || CASE WHEN sector IS NULL THEN '' WHEN sector = '' OR regexp_matches(sector, '[",\n\r]') THEN '"' || replace(sector, '"', '""') || '"' ELSE sector END || ',' || CASE WHEN building_type IS NULL THEN '' WHEN building_type = '' OR regexp_matches(building_type, '[",\n\r]') THEN '"' || replace(building_type, '"', '""') || '"' ELSE building_type END || ',' || CASE WHEN adjustment_type IS NULL THEN '' WHEN adjustment_type = '' OR regexp_matches(adjustment_type, '[",\n\r]') THEN '"' || replace(adjustment_type, '"', '""') || '"' ELSE adjustment_type END || ',' || CASE WHEN quarter IS NULL THEN '' WHEN quarter = '' OR regexp_matches(quarter, '[",\n\r]') THEN '"' || replace(quarter, '"', '""') || '"' ELSE quarter END || ',' || CASE WHEN price_adjustment IS NULL THEN '' WHEN price_adjustment = '' OR regexp_matches(price_adjustment, '[",\n\r]') THEN '"' || replace(price_adjustment, '"', '""') || '"' ELSE price_adjustment END || ',' || coalesce(CAST(dwelling_units_not_commenced AS VARCHAR), '') || ',' || coalesce(CAST(year_end_dwelling_units_not_commenced AS VARCHAR), '') || ',' || coalesce(strftime(quarter_end, '%Y-%m-%d'), '') AS row_text FROM (
WITH ok AS (SELECT * FROM download_runs WHERE workbook = 'dwellings_not_commenced' AND http_status = 200 AND path IS NOT NULL),
picked AS (SELECT path, as_of FROM ok ORDER BY as_of DESC, run_id DESC LIMIT 1),
cells AS (SELECT path, row, col, max(cell) AS cell FROM workbook_cells
          WHERE sheet = 'Data1' AND path IN (SELECT path FROM picked) GROUP BY ALL),
heads AS (SELECT path, col, string_split(cell, ';') AS parts FROM cells
          WHERE row = 1 AND col >= 2 AND cell IS NOT NULL AND regexp_replace(cell, '^[\s;]+|[\s;]+$', '', 'g') <> ''),
fields AS (SELECT * FROM (SELECT path, col,
  regexp_replace(CASE WHEN len(parts) >= 1 THEN parts[1] END, '^[\s;]+|[\s;]+$', '', 'g') AS measure,
  CASE WHEN regexp_replace(CASE WHEN len(parts) >= 2 THEN parts[2] END, '^[\s;]+|[\s;]+$', '', 'g') = 'Total (Type of Building)' THEN 'Total' ELSE regexp_replace(CASE WHEN len(parts) >= 2 THEN parts[2] END, '^[\s;]+|[\s;]+$', '', 'g') END AS building_type,
  CASE WHEN regexp_replace(CASE WHEN len(parts) >= 3 THEN parts[3] END, '^[\s;]+|[\s;]+$', '', 'g') = 'Total (Type of Work)' THEN 'Total Work' ELSE regexp_replace(CASE WHEN len(parts) >= 3 THEN parts[3] END, '^[\s;]+|[\s;]+$', '', 'g') END AS building_work_type,
  regexp_replace(CASE WHEN len(parts) >= 4 THEN array_to_string(parts[4:], ';') END, '^[\s;]+|[\s;]+$', '', 'g') AS state
  FROM heads) ),
rws AS (SELECT path, row, DATE '1899-12-30' + serial AS date FROM (
          SELECT path, row, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS INTEGER) END AS serial FROM cells WHERE col = 1 AND row >= 11) WHERE serial IS NOT NULL),
vals AS (SELECT path, row, col, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM cells WHERE row >= 11 AND col >= 2),
g AS (SELECT f.*, r.row, r.date, v.value, p.as_of FROM fields f JOIN rws r USING (path) JOIN picked p USING (path)
      LEFT JOIN vals v ON v.path = f.path AND v.row = r.row AND v.col = f.col)
SELECT
  g.state AS state,
  'States and Territories' AS region_type,
  g.building_work_type AS building_work_type,
  'Total Sector' AS sector,
  g.building_type AS building_type,
  'Original' AS adjustment_type,
  CAST(year(g.date) AS VARCHAR) || 'Q' || CAST(quarter(g.date) AS VARCHAR) AS quarter,
  'Current Prices' AS price_adjustment,
  g.value AS dwelling_units_not_commenced,
  CASE WHEN count(g.value) OVER w = 4 THEN sum(g.value) OVER w END AS year_end_dwelling_units_not_commenced,
  last_day(make_date(year(g.date), quarter(g.date) * 3, 1)) AS quarter_end
FROM g
WINDOW w AS (PARTITION BY g.path, g.building_type, g.building_work_type, g.state ORDER BY g.date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
UNION ALL
SELECT 'value_not_commenced' AS workbook, CASE WHEN state IS NULL THEN '' WHEN state = '' OR regexp_matches(state, '[",\n\r]') THEN '"' || replace(state, '"', '""') || '"' ELSE state END || ',' || CASE WHEN region_type IS NULL THEN '' WHEN region_type = '' OR regexp_matches(region_type, '[",\n\r]') THEN '"' || replace(region_type, '"', '""') || '"' ELSE region_type END || ',' || CASE WHEN building_work_type IS NULL THEN '' WHEN building_work_type = '' OR regexp_matches(building_work_type, '[",\n\r]') THEN '"' || replace(building_work_type, '"', '""') || '"' ELSE building_work_type END || ',' || CASE WHEN sector IS NULL THEN '' WHEN sector = '' OR regexp_matches(sector, '[",\n\r]') THEN '"' || replace(sector, '"', '""') || '"' ELSE sector END || ',' || CASE WHEN building_type IS NULL THEN '' WHEN building_type = '' OR regexp_matches(building_type, '[",\n\r]') THEN '"' || replace(building_type, '"', '""') || '"' ELSE building_type END || ',' || CASE WHEN price_adjustment IS NULL THEN '' WHEN price_adjustment = '' OR regexp_matches(price_adjustment, '[",\n\r]') THEN '"' || replace(price_adjustment, '"', '""') || '"' ELSE price_adjustment END || ',' || CASE WHEN adjustment_type IS NULL THEN '' WHEN adjustment_type = '' OR regexp_matches(adjustment_type, '[",\n\r]') THEN '"' || replace(adjustment_type, '"', '""') || '"' ELSE adjustment_type END || ',' || CASE WHEN quarter IS NULL THEN '' WHEN quarter = '' OR regexp_matches(quarter, '[",\n\r]') THEN '"' || replace(quarter, '"', '""') || '"' ELSE quarter END || ',' || coalesce(CAST(value_not_commenced AS VARCHAR), '') || ',' || coalesce(CAST(year_end_value_not_commenced AS VARCHAR), '') || ',' || coalesce(strftime(quarter_end, '%Y-%m-%d'), '') AS row_text FROM (
WITH ok AS (SELECT * FROM download_runs WHERE workbook = 'value_not_commenced' AND http_status = 200 AND path IS NOT NULL),
picked AS (SELECT path, as_of FROM ok ORDER BY as_of DESC, run_id DESC LIMIT 1),
cells AS (SELECT path, row, col, max(cell) AS cell FROM workbook_cells
          WHERE sheet = 'Data1' AND path IN (SELECT path FROM picked) GROUP BY ALL),
heads AS (SELECT path, col, string_split(cell, ';') AS parts FROM cells
          WHERE row = 1 AND col >= 2 AND cell IS NOT NULL AND regexp_replace(cell, '^[\s;]+|[\s;]+$', '', 'g') <> ''),
fields AS (SELECT * FROM (SELECT path, col,
  regexp_replace(CASE WHEN len(parts) >= 1 THEN parts[1] END, '^[\s;]+|[\s;]+$', '', 'g') AS measure,
  CASE WHEN regexp_replace(CASE WHEN len(parts) >= 2 THEN parts[2] END, '^[\s;]+|[\s;]+$', '', 'g') = 'Total (Type of Building)' THEN 'Total' ELSE regexp_replace(CASE WHEN len(parts) >= 2 THEN parts[2] END, '^[\s;]+|[\s;]+$', '', 'g') END AS building_type,
  regexp_replace(CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], ';') END, '^[\s;]+|[\s;]+$', '', 'g') AS state
  FROM heads) WHERE measure = 'Value of work not yet commenced'),
rws AS (SELECT path, row, DATE '1899-12-30' + serial AS date FROM (
          SELECT path, row, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS INTEGER) END AS serial FROM cells WHERE col = 1 AND row >= 11) WHERE serial IS NOT NULL),
vals AS (SELECT path, row, col, CASE WHEN regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM cells WHERE row >= 11 AND col >= 2),
g AS (SELECT f.*, r.row, r.date, v.value, p.as_of FROM fields f JOIN rws r USING (path) JOIN picked p USING (path)
      LEFT JOIN vals v ON v.path = f.path AND v.row = r.row AND v.col = f.col)
SELECT
  g.state AS state,
  'States and Territories' AS region_type,
  'Total Work' AS building_work_type,
  'Total Sector' AS sector,
  g.building_type AS building_type,
  'Current Prices' AS price_adjustment,
  'Original' AS adjustment_type,
  CAST(year(g.date) AS VARCHAR) || 'Q' || CAST(quarter(g.date) AS VARCHAR) AS quarter,
  g.value AS value_not_commenced,
  CASE WHEN count(g.value) OVER w = 4 THEN sum(g.value) OVER w END AS year_end_value_not_commenced,
  last_day(make_date(year(g.date), quarter(g.date) * 3, 1)) AS quarter_end
FROM g
WINDOW w AS (PARTITION BY g.path, g.building_type, g.state ORDER BY g.date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
