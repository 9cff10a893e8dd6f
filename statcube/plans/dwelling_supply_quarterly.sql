-- Reference SQL (DuckDB dialect) over the landed tables: approvals by complete quarter,
-- activity and two workbooks on one grid of region codes and quarters.
WITH labels AS (SELECT code, arg_max(label, ordinal) AS label FROM code_lists WHERE dimension = 'REGION' GROUP BY code),
regions AS (
  SELECT code AS region, label AS name FROM labels WHERE regexp_full_match(code, '[0-9]') AND label <> 'Total (State)'
  UNION ALL SELECT 'AUS', 'Total (State)'),
months AS (
  SELECT region, left(month, 4) || 'Q' || CAST((CAST(right(month, 2) AS INTEGER) + 2) // 3 AS VARCHAR) AS quarter, dwelling_units
  FROM {{approvals_monthly}}
  WHERE building_type = 'TOT' AND sector = '9' AND work_type = 'TOT'
    AND region_type = CASE WHEN region = 'AUS' THEN 'AUS' ELSE 'STE' END),
long AS (
  SELECT region, quarter, 'approved' AS measure, sum(dwelling_units) AS value FROM months GROUP BY region, quarter HAVING count(dwelling_units) = 3
  UNION ALL
  SELECT region, quarter, measure, value FROM (
    SELECT region, quarter, m6 AS commenced, m7 AS completed, m8 AS under_construction FROM {{activity_quarterly}}
    WHERE type_bldg = 'TOT' AND sector_own = '9' AND bld_work_type = 'TOT')
  UNPIVOT (value FOR measure IN (commenced, completed, under_construction))
  UNION ALL
  SELECT r.region, quarter, 'demolished', dwelling_units_demolished FROM {{demolitions_quarterly}} d JOIN regions r ON r.name = d.region
  WHERE building_type = 'Total'
  UNION ALL
  SELECT r.region, quarter, 'not_commenced', dwelling_units_not_commenced FROM {{dwellings_not_commenced_quarterly}} d JOIN regions r ON r.name = d.state
  WHERE building_type = 'Total' AND building_work_type = 'Total Work')
SELECT region, quarter, any_value(label) AS state,
  max(value) FILTER (measure = 'approved') AS approved, max(value) FILTER (measure = 'demolished') AS demolished,
  max(value) FILTER (measure = 'not_commenced') AS not_commenced, max(value) FILTER (measure = 'commenced') AS commenced,
  max(value) FILTER (measure = 'completed') AS completed, max(value) FILTER (measure = 'under_construction') AS under_construction,
  last_day(make_date(CAST(left(quarter, 4) AS INTEGER), 3 * CAST(right(quarter, 1) AS INTEGER), 1)) AS quarter_end
FROM long LEFT JOIN labels ON code = region
WHERE value IS NOT NULL AND (region = 'AUS' OR regexp_full_match(region, '[0-9]'))
GROUP BY region, quarter
