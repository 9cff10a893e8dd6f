-- Reference SQL (DuckDB dialect) over the landed tables: dimension codes of the
-- observation tables without a code-list entry.
WITH used AS (
  SELECT 'approval_obs' AS source, 'MEASURE' AS dimension, measure AS code FROM approval_obs UNION ALL
  SELECT 'approval_obs' AS source, 'SECTOR' AS dimension, sector AS code FROM approval_obs UNION ALL
  SELECT 'approval_obs' AS source, 'WORK_TYPE' AS dimension, work_type AS code FROM approval_obs UNION ALL
  SELECT 'approval_obs' AS source, 'BUILDING_TYPE' AS dimension, building_type AS code FROM approval_obs UNION ALL
  SELECT 'approval_obs' AS source, 'REGION_TYPE' AS dimension, region_type AS code FROM approval_obs UNION ALL
  SELECT 'approval_obs' AS source, 'REGION' AS dimension, region AS code FROM approval_obs UNION ALL
  SELECT 'approval_obs' AS source, 'FREQ' AS dimension, freq AS code FROM approval_obs UNION ALL
  SELECT 'activity_obs' AS source, 'MEASURE' AS dimension, measure AS code FROM activity_obs UNION ALL
  SELECT 'activity_obs' AS source, 'REGION' AS dimension, region AS code FROM activity_obs UNION ALL
  SELECT 'activity_obs' AS source, 'PRICE_ADJ' AS dimension, price_adj AS code FROM activity_obs UNION ALL
  SELECT 'activity_obs' AS source, 'BLD_WORK_TYPE' AS dimension, bld_work_type AS code FROM activity_obs UNION ALL
  SELECT 'activity_obs' AS source, 'SECTOR_OWN' AS dimension, sector_own AS code FROM activity_obs UNION ALL
  SELECT 'activity_obs' AS source, 'TYPE_BLDG' AS dimension, type_bldg AS code FROM activity_obs UNION ALL
  SELECT 'activity_obs' AS source, 'TSEST' AS dimension, tsest AS code FROM activity_obs UNION ALL
  SELECT 'activity_obs' AS source, 'FREQ' AS dimension, freq AS code FROM activity_obs),
counted AS (SELECT source, dimension, code, count(*) AS n_rows FROM used WHERE code IS NOT NULL GROUP BY ALL)
SELECT c.source, c.dimension, c.code, c.n_rows FROM counted c
WHERE NOT EXISTS (SELECT 1 FROM code_lists l WHERE l.dimension = c.dimension AND l.code = c.code)
