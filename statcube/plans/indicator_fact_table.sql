-- Reference SQL (DuckDB dialect) over the landed tables: all published indicators as long rows with shared codes.
WITH labels AS (SELECT dimension, code, arg_max(label, ordinal) AS label FROM code_lists WHERE dimension IS NOT NULL AND code IS NOT NULL GROUP BY ALL),
codes AS (
  SELECT dimension, label, min(code) AS code FROM labels
  WHERE label IS NOT NULL AND (dimension <> 'REGION' OR length(code) = 1) GROUP BY ALL),
approvals AS MATERIALIZED (SELECT * FROM {{approvals_monthly}}),
activity AS MATERIALIZED (SELECT * FROM {{activity_quarterly}}),
sheets AS (
  SELECT 'demolitions_quarterly' AS source, 'dwelling_units_demolished' AS measure, region, building_type, building_work_type, quarter_end,
         dwelling_units_demolished AS value, year_end_dwelling_units_demolished AS year_end_value FROM {{demolitions_quarterly}}
  UNION ALL
  SELECT 'dwellings_not_commenced_quarterly', 'dwelling_units_not_commenced', state, building_type, building_work_type, quarter_end,
         dwelling_units_not_commenced, year_end_dwelling_units_not_commenced FROM {{dwellings_not_commenced_quarterly}}
  UNION ALL
  SELECT 'value_not_commenced_quarterly', 'value_not_commenced', state, building_type, building_work_type, quarter_end,
         value_not_commenced, year_end_value_not_commenced FROM {{value_not_commenced_quarterly}}),
coded AS (
  SELECT source, measure, CASE s.region WHEN 'Total (State)' THEN 'AUS' ELSE coalesce(r.code, s.region) END AS region,
         CASE s.building_type WHEN 'Total' THEN 'TOT' ELSE coalesce(b.code, s.building_type) END AS building_type,
         CASE s.building_work_type WHEN 'Total Work' THEN 'TOT' ELSE coalesce(w.code, s.building_work_type) END AS work_type,
         quarter_end, value, year_end_value
  FROM sheets s LEFT JOIN codes r ON r.dimension = 'REGION' AND r.label = s.region
  LEFT JOIN codes b ON b.dimension = 'BUILDING_TYPE' AND b.label = s.building_type
  LEFT JOIN codes w ON w.dimension = 'WORK_TYPE' AND w.label = s.building_work_type),
facts AS (
  SELECT 'approvals_monthly' AS source, m.measure, region_type, region, building_type, work_type, sector, month_end AS period_end,
         CASE m.measure WHEN 'dwelling_units' THEN dwelling_units WHEN 'jobs_value' THEN jobs_value ELSE jobs_count END AS value,
         CASE m.measure WHEN 'dwelling_units' THEN year_end_dwelling_units WHEN 'jobs_value' THEN year_end_jobs_value END AS year_end_value
  FROM approvals, (VALUES ('dwelling_units'), ('jobs_value'), ('jobs_count')) m(measure)
  UNION ALL
  SELECT 'activity_quarterly', 'm' || i, CASE region WHEN 'AUS' THEN 'AUS' ELSE 'STE' END, region, type_bldg, bld_work_type, sector_own, quarter_end,
         [m1, m2, m3, m4, m5, m6, m7, m8][i], [ye_m1, ye_m2, ye_m3, ye_m4, ye_m5, ye_m6, ye_m7, ye_m8][i]
  FROM activity, range(1, 9) r(i)
  UNION ALL
  SELECT source, measure, CASE region WHEN 'AUS' THEN 'AUS' ELSE 'STE' END, region, building_type, work_type, '9', quarter_end, value, year_end_value
  FROM coded)
SELECT * FROM facts WHERE coalesce(value, year_end_value) IS NOT NULL
